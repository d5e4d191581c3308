-- Lines, bottles, liters and dollars per category key and year.
WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY invoice_item_number ORDER BY fetched_at DESC) AS rn
        FROM liquor_sales) WHERE rn = 1
),
d AS (SELECT *, CASE
        WHEN regexp_matches(date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ].*)?$')
            THEN try_strptime(substr(date, 1, 10), '%Y-%m-%d')::DATE
        WHEN regexp_matches(date, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$')
            THEN try_strptime(date, '%m/%d/%Y')::DATE
    END AS sale_date FROM cur)
SELECT year(sale_date)::INTEGER AS year, replace(category_name, '"', '') AS category_name,
       count(*) AS lines, sum(bottles_sold)::BIGINT AS bottles, sum(volume_sold_liters) AS liters,
       sum(sale_dollars)::DECIMAL(38,2) AS dollars
FROM d WHERE sale_date IS NOT NULL GROUP BY 1, 2
