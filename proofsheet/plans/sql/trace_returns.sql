-- Returned items with the store's latest purchase of the item up to that day.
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
s AS (SELECT * FROM d WHERE sale_date IS NOT NULL)
SELECT r.invoice_item_number, r.store_number, r.item_number, r.sale_date AS return_date, -r.bottles_sold::BIGINT AS bottles_returned,
       p.invoice_item_number AS purchase_invoice, p.sale_date AS purchase_date, p.bottles_sold::BIGINT AS bottles_purchased,
       (r.sale_date - p.sale_date)::INT AS days_held,
       (SELECT sum(n.bottles_sold)::BIGINT FROM s n
        WHERE n.store_number = r.store_number AND n.item_number = r.item_number AND n.sale_date <= r.sale_date) AS net_bottles
FROM s r LEFT JOIN s p
  ON p.store_number = r.store_number AND p.item_number = r.item_number AND p.bottles_sold > 0 AND p.sale_date <= r.sale_date
WHERE r.bottles_sold < 0
QUALIFY row_number() OVER (PARTITION BY r.invoice_item_number ORDER BY p.sale_date DESC NULLS LAST, p.invoice_item_number DESC) = 1
