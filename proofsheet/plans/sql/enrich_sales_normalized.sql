-- Enrichment with categories matched after removing quotes, trimming and upper-casing.
WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY invoice_item_number ORDER BY fetched_at DESC) AS rn
        FROM liquor_sales) WHERE rn = 1
),
strength AS (
    SELECT upper(trim(replace(category_name, '"', ''))) AS k, arg_max(percent, line_no) AS percent
    FROM strength_lookup GROUP BY 1
),
matched AS (
    SELECT c.*, s.percent, CASE
        WHEN regexp_matches(c.date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ].*)?$')
            THEN try_strptime(substr(c.date, 1, 10), '%Y-%m-%d')::DATE
        WHEN regexp_matches(c.date, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$')
            THEN try_strptime(c.date, '%m/%d/%Y')::DATE
    END AS purchase_date
    FROM cur c JOIN strength s ON upper(trim(replace(c.category_name, '"', ''))) = s.k
),
enriched AS (
    SELECT invoice_item_number, purchase_date, upper(trim(city)) AS city, sale_dollars AS price,
           volume_sold_liters * percent AS pure_alcohol_volume, replace(store_name, '"', '') AS store_name
    FROM matched
    WHERE purchase_date IS NOT NULL AND sale_dollars IS NOT NULL AND volume_sold_liters IS NOT NULL
)
SELECT * FROM enriched
