-- Rows of the HEARTLAND section (case ignored), without the state cell.
WITH s AS (
    SELECT *, last_value(nullif(cells[1], '') IGNORE NULLS) OVER (
        PARTITION BY file_name ORDER BY row_idx
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS state
    FROM report_cells
)
SELECT file_name, row_idx, list_slice(cells, 2, len(cells)) AS cells
FROM s WHERE lower(state) = lower('HEARTLAND')
