-- Year-over-year change of violent and property crime rates per city.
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
),
y AS (
    SELECT upper(city) AS city, year, count(*) AS lines,
           avg(violent_crime_total / (population / 100.0)) AS violent_rate,
           avg(property_crime_total / (population / 100.0)) AS property_rate
    FROM crime WHERE year IS NOT NULL AND city IS NOT NULL AND population > 0
    GROUP BY 1, 2
)
SELECT city, year, lines, violent_rate, property_rate,
       lag(year) OVER (PARTITION BY city ORDER BY year) AS prev_year,
       violent_rate - lag(violent_rate) OVER (PARTITION BY city ORDER BY year) AS violent_change,
       property_rate - lag(property_rate) OVER (PARTITION BY city ORDER BY year) AS property_change
FROM y
