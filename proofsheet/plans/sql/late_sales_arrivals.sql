-- Feed rows and invoices per sale year and fetch-lag bucket.
WITH d AS (
    SELECT invoice_item_number, CASE
        WHEN regexp_matches(date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ].*)?$')
            THEN try_strptime(substr(date, 1, 10), '%Y-%m-%d')::DATE
        WHEN regexp_matches(date, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$')
            THEN try_strptime(date, '%m/%d/%Y')::DATE
    END AS day,
           (fetched_at AT TIME ZONE 'UTC')::DATE AS fetch_day
    FROM liquor_sales
),
l AS (SELECT *, fetch_day - day AS lag FROM d WHERE day IS NOT NULL)
SELECT year(day)::INTEGER AS sale_year,
       CASE WHEN lag <= 10 THEN '0-10' WHEN lag <= 30 THEN '11-30' WHEN lag <= 90 THEN '31-90'
            WHEN lag <= 365 THEN '91-365' ELSE '366+' END AS lag_bucket,
       count(*) AS rows, count(DISTINCT invoice_item_number) AS invoices
FROM l GROUP BY 1, 2
