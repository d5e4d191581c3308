-- Current sales per category key (quotes removed, case and blanks kept).
WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY invoice_item_number ORDER BY fetched_at DESC) AS rn
        FROM liquor_sales) WHERE rn = 1
)
SELECT replace(category_name, '"', '') AS category_name, count(*) AS row_count
FROM cur GROUP BY 1
