-- Each sheet row with the last non-empty first cell at or above it.
SELECT file_name, row_idx,
       last_value(nullif(cells[1], '') IGNORE NULLS) OVER (
           PARTITION BY file_name ORDER BY row_idx
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS state
FROM report_cells
