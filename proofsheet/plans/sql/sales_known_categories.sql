-- Current sales whose category (quotes removed) is a lookup key.
WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY invoice_item_number ORDER BY fetched_at DESC) AS rn
        FROM liquor_sales) WHERE rn = 1
)
SELECT * FROM cur
WHERE replace(category_name, '"', '') IN (SELECT category_name FROM strength_lookup)
