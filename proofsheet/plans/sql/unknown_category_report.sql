-- Sales categories the lookup misses, with volume and a normalised-match flag.
WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY invoice_item_number ORDER BY fetched_at DESC) AS rn
        FROM liquor_sales) WHERE rn = 1
),
k AS (
    SELECT replace(category_name, '"', '') AS category_name, count(*) AS row_count,
           sum(volume_sold_liters) AS liters, sum(sale_dollars)::DECIMAL(38,2) AS dollars
    FROM cur WHERE category_name IS NOT NULL GROUP BY 1
)
SELECT category_name, row_count, liters, dollars,
       upper(trim(category_name)) IN (SELECT upper(trim(replace(category_name, '"', ''))) FROM strength_lookup) AS upper_known
FROM k WHERE category_name NOT IN (SELECT category_name FROM strength_lookup)
