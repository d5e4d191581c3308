-- Feed rows and distinct invoices with a sale day in 2015.
SELECT DATE '2015-01-01' AS start, DATE '2015-12-31' AS "end", count(*) AS row_count,
       count(DISTINCT invoice_item_number) AS distinct_invoices
FROM liquor_sales
WHERE CASE
        WHEN regexp_matches(date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ].*)?$')
            THEN try_strptime(substr(date, 1, 10), '%Y-%m-%d')::DATE
        WHEN regexp_matches(date, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$')
            THEN try_strptime(date, '%m/%d/%Y')::DATE
    END BETWEEN DATE '2015-01-01' AND DATE '2015-12-31'
