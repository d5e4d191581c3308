-- Failing feed rows per data check.
WITH keys AS (SELECT DISTINCT category_name FROM strength_lookup),
f AS (
    SELECT s.*, k.category_name IS NOT NULL AS known
    FROM liquor_sales s LEFT JOIN keys k ON replace(s.category_name, '"', '') = k.category_name
)
SELECT * FROM (
    SELECT 'date_unparsable' AS "check", count(*) FILTER (WHERE (CASE
        WHEN regexp_matches(date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ].*)?$')
            THEN try_strptime(substr(date, 1, 10), '%Y-%m-%d')::DATE
        WHEN regexp_matches(date, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$')
            THEN try_strptime(date, '%m/%d/%Y')::DATE
    END) IS NULL) AS failing_rows FROM f
    UNION ALL SELECT 'category_missing', count(*) FILTER (WHERE category_name IS NULL) FROM f
    UNION ALL SELECT 'category_unknown', count(*) FILTER (WHERE category_name IS NOT NULL AND NOT known) FROM f
    UNION ALL SELECT 'amount_missing', count(*) FILTER (WHERE sale_dollars IS NULL) FROM f
    UNION ALL SELECT 'volume_missing', count(*) FILTER (WHERE volume_sold_liters IS NULL) FROM f
    UNION ALL SELECT 'bottles_negative', count(*) FILTER (WHERE bottles_sold < 0) FROM f
    UNION ALL SELECT 'repeated_invoice', count(*) - count(DISTINCT invoice_item_number) FROM liquor_sales
)
