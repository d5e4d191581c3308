-- Landed crime text against the workbooks: sorted value lists per city-year and column, compared.
WITH landed AS (
WITH crime AS (
    SELECT line_id,
           CASE WHEN regexp_matches(p[1], '^-?[0-9]+(\.[0-9]*)?$') THEN TRY_CAST(regexp_extract(p[1], '^(-?[0-9]+)', 1) AS INTEGER) END AS year,
           nullif(p[2], '') AS city,
           CASE WHEN regexp_matches(p[3], '^-?[0-9]+(\.[0-9]*)?$') THEN TRY_CAST(regexp_extract(p[3], '^(-?[0-9]+)', 1) AS INTEGER) END AS population,
           CASE WHEN regexp_matches(p[4], '^-?[0-9]+(\.[0-9]*)?$') THEN TRY_CAST(regexp_extract(p[4], '^(-?[0-9]+)', 1) AS INTEGER) END AS violent_crime_total,
           CASE WHEN regexp_matches(p[5], '^-?[0-9]+(\.[0-9]*)?$') THEN TRY_CAST(regexp_extract(p[5], '^(-?[0-9]+)', 1) AS INTEGER) END AS murder_and_nonnegligent_manslaughter,
           CASE WHEN regexp_matches(p[6], '^-?[0-9]+(\.[0-9]*)?$') THEN TRY_CAST(regexp_extract(p[6], '^(-?[0-9]+)', 1) AS INTEGER) END AS rape,
           CASE WHEN regexp_matches(p[7], '^-?[0-9]+(\.[0-9]*)?$') THEN TRY_CAST(regexp_extract(p[7], '^(-?[0-9]+)', 1) AS INTEGER) END AS robbery,
           CASE WHEN regexp_matches(p[8], '^-?[0-9]+(\.[0-9]*)?$') THEN TRY_CAST(regexp_extract(p[8], '^(-?[0-9]+)', 1) AS INTEGER) END AS aggravated_assault,
           CASE WHEN regexp_matches(p[9], '^-?[0-9]+(\.[0-9]*)?$') THEN TRY_CAST(regexp_extract(p[9], '^(-?[0-9]+)', 1) AS INTEGER) END AS property_crime_total,
           CASE WHEN regexp_matches(p[10], '^-?[0-9]+(\.[0-9]*)?$') THEN TRY_CAST(regexp_extract(p[10], '^(-?[0-9]+)', 1) AS INTEGER) END AS burglary,
           CASE WHEN regexp_matches(p[11], '^-?[0-9]+(\.[0-9]*)?$') THEN TRY_CAST(regexp_extract(p[11], '^(-?[0-9]+)', 1) AS INTEGER) END AS larceny_theft,
           CASE WHEN regexp_matches(p[12], '^-?[0-9]+(\.[0-9]*)?$') THEN TRY_CAST(regexp_extract(p[12], '^(-?[0-9]+)', 1) AS INTEGER) END AS motor_vehicle_theft,
           CASE WHEN regexp_matches(p[13], '^-?[0-9]+(\.[0-9]*)?$') THEN TRY_CAST(regexp_extract(p[13], '^(-?[0-9]+)', 1) AS INTEGER) END AS arson
    FROM (SELECT line_id, string_split(line, ',') AS p FROM crime_lines)
)
SELECT * FROM crime
),
reported AS (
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
),
l AS (
    SELECT year, upper(trim(city)) AS city,
           list_sort(list(DISTINCT coalesce(population::VARCHAR, 'null'))) AS population,
           list_sort(list(DISTINCT coalesce(violent_crime_total::VARCHAR, 'null'))) AS violent_crime_total,
           list_sort(list(DISTINCT coalesce(murder_and_nonnegligent_manslaughter::VARCHAR, 'null'))) AS murder_and_nonnegligent_manslaughter,
           list_sort(list(DISTINCT coalesce(rape::VARCHAR, 'null'))) AS rape,
           list_sort(list(DISTINCT coalesce(robbery::VARCHAR, 'null'))) AS robbery,
           list_sort(list(DISTINCT coalesce(aggravated_assault::VARCHAR, 'null'))) AS aggravated_assault,
           list_sort(list(DISTINCT coalesce(property_crime_total::VARCHAR, 'null'))) AS property_crime_total,
           list_sort(list(DISTINCT coalesce(burglary::VARCHAR, 'null'))) AS burglary,
           list_sort(list(DISTINCT coalesce(larceny_theft::VARCHAR, 'null'))) AS larceny_theft,
           list_sort(list(DISTINCT coalesce(motor_vehicle_theft::VARCHAR, 'null'))) AS motor_vehicle_theft,
           list_sort(list(DISTINCT coalesce(arson::VARCHAR, 'null'))) AS arson
    FROM landed WHERE year IS NOT NULL AND trim(city) <> '' AND coalesce(population, violent_crime_total, murder_and_nonnegligent_manslaughter, rape, robbery, aggravated_assault, property_crime_total, burglary, larceny_theft, motor_vehicle_theft, arson) IS NOT NULL GROUP BY 1, 2
),
r AS (
    SELECT year, upper(trim(city)) AS city,
           list_sort(list(DISTINCT coalesce(population::VARCHAR, 'null'))) AS population,
           list_sort(list(DISTINCT coalesce(violent_crime_total::VARCHAR, 'null'))) AS violent_crime_total,
           list_sort(list(DISTINCT coalesce(murder_and_nonnegligent_manslaughter::VARCHAR, 'null'))) AS murder_and_nonnegligent_manslaughter,
           list_sort(list(DISTINCT coalesce(rape::VARCHAR, 'null'))) AS rape,
           list_sort(list(DISTINCT coalesce(robbery::VARCHAR, 'null'))) AS robbery,
           list_sort(list(DISTINCT coalesce(aggravated_assault::VARCHAR, 'null'))) AS aggravated_assault,
           list_sort(list(DISTINCT coalesce(property_crime_total::VARCHAR, 'null'))) AS property_crime_total,
           list_sort(list(DISTINCT coalesce(burglary::VARCHAR, 'null'))) AS burglary,
           list_sort(list(DISTINCT coalesce(larceny_theft::VARCHAR, 'null'))) AS larceny_theft,
           list_sort(list(DISTINCT coalesce(motor_vehicle_theft::VARCHAR, 'null'))) AS motor_vehicle_theft,
           list_sort(list(DISTINCT coalesce(arson::VARCHAR, 'null'))) AS arson
    FROM reported WHERE year IS NOT NULL AND trim(city) <> '' AND coalesce(population, violent_crime_total, murder_and_nonnegligent_manslaughter, rape, robbery, aggravated_assault, property_crime_total, burglary, larceny_theft, motor_vehicle_theft, arson) IS NOT NULL GROUP BY 1, 2
),
both_sides AS (
    SELECT year, city, l.year IS NULL AS no_landed, r.year IS NULL AS no_reported,
           list_filter([CASE WHEN l.population <> r.population THEN 'population' END,
           CASE WHEN l.violent_crime_total <> r.violent_crime_total THEN 'violent_crime_total' END,
           CASE WHEN l.murder_and_nonnegligent_manslaughter <> r.murder_and_nonnegligent_manslaughter THEN 'murder_and_nonnegligent_manslaughter' END,
           CASE WHEN l.rape <> r.rape THEN 'rape' END,
           CASE WHEN l.robbery <> r.robbery THEN 'robbery' END,
           CASE WHEN l.aggravated_assault <> r.aggravated_assault THEN 'aggravated_assault' END,
           CASE WHEN l.property_crime_total <> r.property_crime_total THEN 'property_crime_total' END,
           CASE WHEN l.burglary <> r.burglary THEN 'burglary' END,
           CASE WHEN l.larceny_theft <> r.larceny_theft THEN 'larceny_theft' END,
           CASE WHEN l.motor_vehicle_theft <> r.motor_vehicle_theft THEN 'motor_vehicle_theft' END,
           CASE WHEN l.arson <> r.arson THEN 'arson' END], lambda c: c IS NOT NULL) AS differing_columns
    FROM l FULL JOIN r USING (year, city)
)
SELECT year, city, CASE WHEN no_reported THEN 'landed_only' WHEN no_landed THEN 'reported_only'
                        WHEN len(differing_columns) > 0 THEN 'different' ELSE 'same' END AS status, differing_columns
FROM both_sides
