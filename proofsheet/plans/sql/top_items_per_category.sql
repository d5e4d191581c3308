-- The 5 items with the most bottles per category and year, ties by item.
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
    END AS sale_date FROM cur),
t AS (
    SELECT year(sale_date)::INTEGER AS year, replace(category_name, '"', '') AS category_name, item_number,
           sum(bottles_sold)::BIGINT AS bottles, sum(sale_dollars)::DECIMAL(38,2) AS dollars
    FROM d WHERE sale_date IS NOT NULL AND category_name IS NOT NULL GROUP BY 1, 2, 3
),
r AS (SELECT *, row_number() OVER (PARTITION BY year, category_name ORDER BY bottles DESC NULLS LAST, item_number) AS rank FROM t)
SELECT year, category_name, rank::INTEGER AS rank, item_number, bottles, dollars FROM r WHERE rank <= 5
