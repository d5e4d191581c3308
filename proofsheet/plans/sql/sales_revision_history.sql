-- Versions of each invoice line: fetches that differ from the one before, each valid until the next.
WITH f AS (SELECT DISTINCT ON (invoice_item_number, fetched_at) * FROM liquor_sales),
v AS (SELECT *, row(*COLUMNS(* EXCLUDE (fetched_at))) AS whole FROM f),
p AS (SELECT *, lag(whole) OVER (PARTITION BY invoice_item_number ORDER BY fetched_at) AS earlier FROM v)
SELECT * EXCLUDE (fetched_at, whole, earlier), fetched_at AS valid_from,
       lead(fetched_at) OVER (PARTITION BY invoice_item_number ORDER BY fetched_at) AS valid_to
FROM p WHERE whole IS DISTINCT FROM earlier
