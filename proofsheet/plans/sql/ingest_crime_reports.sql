-- Every workbook to crime rows: flat layout before 2020, HEARTLAND section after.
WITH s AS (
    SELECT *, last_value(nullif(cells[1], '') IGNORE NULLS) OVER (
        PARTITION BY file_name ORDER BY row_idx
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS state
    FROM report_cells WHERE TRY_CAST(regexp_extract(file_name, '(^|[^0-9])([0-9]{4})([^0-9]|$)', 2) AS INTEGER) >= 2020
)
SELECT TRY_CAST(regexp_extract(file_name, '(^|[^0-9])([0-9]{4})([^0-9]|$)', 2) AS INTEGER) AS year,
       cells[2] AS city,
       CASE WHEN regexp_matches(cells[3], '^-?[0-9]+(\.[0-9]*)?$') THEN TRY_CAST(regexp_extract(cells[3], '^(-?[0-9]+)', 1) AS INTEGER) END AS population,
       CASE WHEN regexp_matches(cells[4], '^-?[0-9]+(\.[0-9]*)?$') THEN TRY_CAST(regexp_extract(cells[4], '^(-?[0-9]+)', 1) AS INTEGER) END AS violent_crime_total,
       CASE WHEN regexp_matches(cells[5], '^-?[0-9]+(\.[0-9]*)?$') THEN TRY_CAST(regexp_extract(cells[5], '^(-?[0-9]+)', 1) AS INTEGER) END AS murder_and_nonnegligent_manslaughter,
       CASE WHEN regexp_matches(cells[6], '^-?[0-9]+(\.[0-9]*)?$') THEN TRY_CAST(regexp_extract(cells[6], '^(-?[0-9]+)', 1) AS INTEGER) END AS rape,
       CASE WHEN regexp_matches(cells[7], '^-?[0-9]+(\.[0-9]*)?$') THEN TRY_CAST(regexp_extract(cells[7], '^(-?[0-9]+)', 1) AS INTEGER) END AS robbery,
       CASE WHEN regexp_matches(cells[8], '^-?[0-9]+(\.[0-9]*)?$') THEN TRY_CAST(regexp_extract(cells[8], '^(-?[0-9]+)', 1) AS INTEGER) END AS aggravated_assault,
       CASE WHEN regexp_matches(cells[9], '^-?[0-9]+(\.[0-9]*)?$') THEN TRY_CAST(regexp_extract(cells[9], '^(-?[0-9]+)', 1) AS INTEGER) END AS property_crime_total,
       CASE WHEN regexp_matches(cells[10], '^-?[0-9]+(\.[0-9]*)?$') THEN TRY_CAST(regexp_extract(cells[10], '^(-?[0-9]+)', 1) AS INTEGER) END AS burglary,
       CASE WHEN regexp_matches(cells[11], '^-?[0-9]+(\.[0-9]*)?$') THEN TRY_CAST(regexp_extract(cells[11], '^(-?[0-9]+)', 1) AS INTEGER) END AS larceny_theft,
       CASE WHEN regexp_matches(cells[12], '^-?[0-9]+(\.[0-9]*)?$') THEN TRY_CAST(regexp_extract(cells[12], '^(-?[0-9]+)', 1) AS INTEGER) END AS motor_vehicle_theft,
       CASE WHEN regexp_matches(cells[13], '^-?[0-9]+(\.[0-9]*)?$') THEN TRY_CAST(regexp_extract(cells[13], '^(-?[0-9]+)', 1) AS INTEGER) END AS arson
FROM s WHERE lower(state) = lower('HEARTLAND')
UNION ALL
SELECT TRY_CAST(regexp_extract(file_name, '(^|[^0-9])([0-9]{4})([^0-9]|$)', 2) AS INTEGER) AS year,
       cells[1] AS city,
       CASE WHEN regexp_matches(cells[2], '^-?[0-9]+(\.[0-9]*)?$') THEN TRY_CAST(regexp_extract(cells[2], '^(-?[0-9]+)', 1) AS INTEGER) END AS population,
       CASE WHEN regexp_matches(cells[3], '^-?[0-9]+(\.[0-9]*)?$') THEN TRY_CAST(regexp_extract(cells[3], '^(-?[0-9]+)', 1) AS INTEGER) END AS violent_crime_total,
       CASE WHEN regexp_matches(cells[4], '^-?[0-9]+(\.[0-9]*)?$') THEN TRY_CAST(regexp_extract(cells[4], '^(-?[0-9]+)', 1) AS INTEGER) END AS murder_and_nonnegligent_manslaughter,
       CASE WHEN regexp_matches(cells[5], '^-?[0-9]+(\.[0-9]*)?$') THEN TRY_CAST(regexp_extract(cells[5], '^(-?[0-9]+)', 1) AS INTEGER) END AS rape,
       CASE WHEN regexp_matches(cells[6], '^-?[0-9]+(\.[0-9]*)?$') THEN TRY_CAST(regexp_extract(cells[6], '^(-?[0-9]+)', 1) AS INTEGER) END AS robbery,
       CASE WHEN regexp_matches(cells[7], '^-?[0-9]+(\.[0-9]*)?$') THEN TRY_CAST(regexp_extract(cells[7], '^(-?[0-9]+)', 1) AS INTEGER) END AS aggravated_assault,
       CASE WHEN regexp_matches(cells[8], '^-?[0-9]+(\.[0-9]*)?$') THEN TRY_CAST(regexp_extract(cells[8], '^(-?[0-9]+)', 1) AS INTEGER) END AS property_crime_total,
       CASE WHEN regexp_matches(cells[9], '^-?[0-9]+(\.[0-9]*)?$') THEN TRY_CAST(regexp_extract(cells[9], '^(-?[0-9]+)', 1) AS INTEGER) END AS burglary,
       CASE WHEN regexp_matches(cells[10], '^-?[0-9]+(\.[0-9]*)?$') THEN TRY_CAST(regexp_extract(cells[10], '^(-?[0-9]+)', 1) AS INTEGER) END AS larceny_theft,
       CASE WHEN regexp_matches(cells[11], '^-?[0-9]+(\.[0-9]*)?$') THEN TRY_CAST(regexp_extract(cells[11], '^(-?[0-9]+)', 1) AS INTEGER) END AS motor_vehicle_theft,
       CASE WHEN regexp_matches(cells[12], '^-?[0-9]+(\.[0-9]*)?$') THEN TRY_CAST(regexp_extract(cells[12], '^(-?[0-9]+)', 1) AS INTEGER) END AS arson
FROM report_cells
WHERE TRY_CAST(regexp_extract(file_name, '(^|[^0-9])([0-9]{4})([^0-9]|$)', 2) AS INTEGER) < 2020
  AND len(cells) >= 1 AND cells[1] IS NOT NULL AND cells[1] <> '' AND cells[1] <> 'City'
