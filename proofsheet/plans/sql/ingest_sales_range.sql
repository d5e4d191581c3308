-- One range load (2015): per invoice in the range, the latest fetched row.
WITH r AS (
    SELECT *, CASE
        WHEN regexp_matches(date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ].*)?$')
            THEN try_strptime(substr(date, 1, 10), '%Y-%m-%d')::DATE
        WHEN regexp_matches(date, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$')
            THEN try_strptime(date, '%m/%d/%Y')::DATE
    END AS purchase_date FROM liquor_sales
),
q AS (
    SELECT *, row_number() OVER (PARTITION BY invoice_item_number ORDER BY fetched_at DESC) AS rn
    FROM r WHERE purchase_date BETWEEN DATE '2015-01-01' AND DATE '2015-12-31'
)
SELECT * EXCLUDE (rn) FROM q WHERE rn = 1
