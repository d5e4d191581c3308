-- Sales dollars and bottles per resident per city and year.
WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY invoice_item_number ORDER BY fetched_at DESC) AS rn
        FROM liquor_sales) WHERE rn = 1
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
s AS (
    SELECT year(CASE
        WHEN regexp_matches(date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ].*)?$')
            THEN try_strptime(substr(date, 1, 10), '%Y-%m-%d')::DATE
        WHEN regexp_matches(date, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$')
            THEN try_strptime(date, '%m/%d/%Y')::DATE
    END)::INTEGER AS year, city, sum(sale_dollars) AS dollars, sum(bottles_sold) AS bottles
    FROM cur WHERE (CASE
        WHEN regexp_matches(date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ].*)?$')
            THEN try_strptime(substr(date, 1, 10), '%Y-%m-%d')::DATE
        WHEN regexp_matches(date, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$')
            THEN try_strptime(date, '%m/%d/%Y')::DATE
    END) IS NOT NULL GROUP BY 1, 2
)
SELECT s.year, s.city, c.population,
       CASE WHEN c.population <> 0 THEN s.dollars::DOUBLE / c.population END AS dollars_per_resident,
       CASE WHEN c.population <> 0 THEN s.bottles::DOUBLE / c.population END AS bottles_per_resident
FROM s JOIN crime c ON s.year = c.year AND s.city = upper(c.city)
