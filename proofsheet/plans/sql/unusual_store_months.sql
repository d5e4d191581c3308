-- Store months farther from the median of the year before than five times its median distance.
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
m AS (SELECT store_number, date_trunc('month', sale_date)::DATE AS month, coalesce(sum(sale_dollars), 0) AS dollars
      FROM d WHERE sale_date IS NOT NULL GROUP BY 1, 2),
e AS (SELECT store_number, unnest(generate_series(min(month), (SELECT max(month) FROM m), INTERVAL 1 MONTH))::DATE AS month
      FROM m GROUP BY 1),
f AS (SELECT e.store_number, e.month, (coalesce(dollars, 0) * 100)::BIGINT AS cents FROM e LEFT JOIN m USING (store_number, month)),
-- Medians are kept doubled, then fourfold, so that they stay whole numbers.
b AS (SELECT a.store_number, a.month, a.cents, list_sort(list(p.cents)) AS year
      FROM f a JOIN f p ON p.store_number = a.store_number AND p.month < a.month AND p.month >= a.month - INTERVAL 12 MONTH
      GROUP BY 1, 2, 3 HAVING count(*) = 12),
n AS (SELECT *, year[6] + year[7] AS normal2 FROM b),
o AS (SELECT *, list_sort([abs(2 * x - normal2) FOR x IN year]) AS apart FROM n),
s AS (SELECT *, apart[6] + apart[7] AS spread4 FROM o)
SELECT store_number, month, (cents / 100.0)::DECIMAL(38,2) AS dollars, (normal2 / 200.0)::DECIMAL(38,3) AS normal_dollars,
       (spread4 / 400.0)::DECIMAL(38,4) AS spread, (4 * cents - 2 * normal2)::DOUBLE / spread4 AS score
FROM s WHERE spread4 > 0 AND abs(4 * cents - 2 * normal2) > 5 * spread4
