-- One percent per lookup category, the highest line winning.
WITH strength AS (
    SELECT category_name, arg_max(percent, line_no) AS percent FROM strength_lookup GROUP BY category_name
)
SELECT category_name, percent FROM strength
