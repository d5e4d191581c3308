-- Percent below the rolling 25-row high per symbol, full windows only.
WITH v AS (
    SELECT line_id, line,
           coalesce(json_type(CASE WHEN json_valid(line) THEN line END) = 'OBJECT', false) AS is_obj
    FROM quote_lines
),
f AS (
    SELECT line_id, line, is_obj,
           json_extract_string(CASE WHEN is_obj THEN line END, '$.symbol') AS symbol,
           json_extract_string(CASE WHEN is_obj THEN line END, '$.date') AS d,
           json_extract_string(CASE WHEN is_obj THEN line END, '$.close') AS c,
           json_type(CASE WHEN is_obj THEN line END, '$.close') AS ct
    FROM v
),
q AS (
    SELECT *,
           CASE WHEN regexp_matches(d, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$') THEN try_strptime(d, '%m/%d/%Y')::DATE END AS date,
           CASE WHEN ct IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'INTEGER') THEN TRY_CAST(c AS DOUBLE)
                WHEN regexp_matches(replace(c, '$', ''), '^([0-9]+\.?[0-9]*|\.[0-9]+)$') THEN TRY_CAST(replace(c, '$', '') AS DOUBLE)
           END AS close
    FROM f
),
valid AS (
    SELECT line_id, symbol, date, close FROM q
    WHERE is_obj AND coalesce(symbol, '') <> '' AND coalesce(d, '') <> '' AND coalesce(c, '') <> ''
      AND date IS NOT NULL AND close IS NOT NULL
),
w AS (
    SELECT symbol, date, close,
           row_number() OVER (PARTITION BY symbol ORDER BY date, close) AS pos,
           max(close) OVER (PARTITION BY symbol ORDER BY date, close ROWS BETWEEN 24 PRECEDING AND CURRENT ROW) AS high
    FROM valid
)
SELECT symbol, date,
       least(0.0, (close - greatest(high, 4.9e-324)) / greatest(high, 4.9e-324)) * 100 AS lrc
FROM w WHERE pos >= 25
