-- Runs of quotes below the highest close before them, with the quotes just before and after.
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
o AS (
    SELECT symbol, date, close, row_number() OVER s AS pos,
           max(close) OVER (PARTITION BY symbol ORDER BY date, close, line_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high
    FROM valid WINDOW s AS (PARTITION BY symbol ORDER BY date, close, line_id)
),
g AS (
    SELECT *, coalesce(close < high, false) AS under,
           sum(CASE WHEN coalesce(close < high, false) THEN 0 ELSE 1 END) OVER (PARTITION BY symbol ORDER BY pos) AS spell
    FROM o
),
r AS (
    SELECT symbol, spell, min(date) FILTER (under) AS start_date,
           min(date) FILTER (NOT under) AS peak_date, min(close) FILTER (NOT under) AS peak_close,
           arg_min(date, row(close, date)) FILTER (under) AS trough_date, min(close) FILTER (under) AS trough_close,
           count(*) FILTER (under) AS quotes
    FROM g GROUP BY 1, 2
)
SELECT r.symbol, start_date, peak_date, peak_close, trough_date, trough_close,
       CASE WHEN peak_close > 0 THEN (trough_close - peak_close) / peak_close * 100 END AS depth, quotes, n.date AS recovery_date
FROM r LEFT JOIN g n ON n.symbol = r.symbol AND n.spell = r.spell + 1 AND NOT n.under
WHERE quotes > 0
