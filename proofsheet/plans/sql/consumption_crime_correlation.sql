-- Correlation of consumption with each crime rate, over all city-years and within cities.
WITH compared AS (
WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY invoice_item_number ORDER BY fetched_at DESC) AS rn
        FROM liquor_sales) WHERE rn = 1
),
strength AS (
    SELECT category_name, arg_max(percent, line_no) AS percent FROM strength_lookup GROUP BY category_name
),
matched AS (
    SELECT c.*, s.percent, CASE
        WHEN regexp_matches(c.date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ].*)?$')
            THEN try_strptime(substr(c.date, 1, 10), '%Y-%m-%d')::DATE
        WHEN regexp_matches(c.date, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$')
            THEN try_strptime(c.date, '%m/%d/%Y')::DATE
    END AS purchase_date
    FROM cur c JOIN strength s ON replace(c.category_name, '"', '') = s.category_name
),
enriched AS (
    SELECT invoice_item_number, purchase_date, city, sale_dollars AS price,
           volume_sold_liters * percent AS pure_alcohol_volume,
           replace(store_name, '"', '') AS store_name
    FROM matched
    WHERE purchase_date IS NOT NULL AND sale_dollars IS NOT NULL AND volume_sold_liters IS NOT NULL
),
crime AS (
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
yearly AS (
    SELECT year(purchase_date)::INTEGER AS year, city, sum(pure_alcohol_volume) AS total
    FROM enriched GROUP BY 1, 2
)
SELECT y.year, y.city,
       CASE WHEN c.population <> 0 THEN y.total / c.population END AS avg_alcohol_consumption,
       CASE WHEN c.population <> 0 THEN c.violent_crime_total / (c.population / 100.0) END AS violent_crime_total_rate,
       CASE WHEN c.population <> 0 THEN c.murder_and_nonnegligent_manslaughter / (c.population / 100.0) END AS murder_and_nonnegligent_manslaughter_rate,
       CASE WHEN c.population <> 0 THEN c.rape / (c.population / 100.0) END AS rape_rate,
       CASE WHEN c.population <> 0 THEN c.robbery / (c.population / 100.0) END AS robbery_rate,
       CASE WHEN c.population <> 0 THEN c.aggravated_assault / (c.population / 100.0) END AS aggravated_assault_rate,
       CASE WHEN c.population <> 0 THEN c.property_crime_total / (c.population / 100.0) END AS property_crime_total_rate,
       CASE WHEN c.population <> 0 THEN c.burglary / (c.population / 100.0) END AS burglary_rate,
       CASE WHEN c.population <> 0 THEN c.larceny_theft / (c.population / 100.0) END AS larceny_theft_rate,
       CASE WHEN c.population <> 0 THEN c.motor_vehicle_theft / (c.population / 100.0) END AS motor_vehicle_theft_rate,
       CASE WHEN c.population <> 0 THEN c.arson / (c.population / 100.0) END AS arson_rate
FROM yearly y JOIN crime c ON y.year = c.year AND y.city = upper(c.city)
),
long AS (
    SELECT city, avg_alcohol_consumption AS x, replace(offence, '_rate', '') AS offence, y
    FROM (UNPIVOT compared ON COLUMNS('.*_rate') INTO NAME offence VALUE y) WHERE avg_alcohol_consumption IS NOT NULL
),
centred AS (
    SELECT *, x - avg(x) OVER c AS dx, y - avg(y) OVER c AS dy, min(x) OVER c < max(x) OVER c AS x_moves, min(y) OVER c < max(y) OVER c AS y_moves
    FROM long WINDOW c AS (PARTITION BY offence, city)
),
offences AS (
    SELECT * FROM (
        VALUES ('violent_crime_total'),
             ('murder_and_nonnegligent_manslaughter'),
             ('rape'),
             ('robbery'),
             ('aggravated_assault'),
             ('property_crime_total'),
             ('burglary'),
             ('larceny_theft'),
             ('motor_vehicle_theft'),
             ('arson')) AS t(offence)
)
SELECT offence, count(x) AS city_years, count(DISTINCT city) AS cities,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation,
       CASE WHEN bool_or(x_moves) AND bool_or(y_moves) THEN sum(dx * dy) / sqrt(sum(dx * dx) * sum(dy * dy)) END AS within_city_correlation
FROM offences LEFT JOIN centred USING (offence) GROUP BY offence
