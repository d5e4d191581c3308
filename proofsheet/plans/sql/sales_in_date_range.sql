-- Current sales with a parsed sale day in 2015, with that day added.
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
SELECT * FROM d WHERE sale_date BETWEEN DATE '2015-01-01' AND DATE '2015-12-31'
