-- Each physical CSV line with the record it belongs to: a line starts a record
-- when the quotes on all earlier lines of its file number even.
WITH q AS (
    SELECT line_id, file_name, line_no,
           coalesce(sum(length(line) - length(replace(line, '"', ''))) OVER (
               PARTITION BY file_name ORDER BY line_no
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) % 2 = 0 AS starts_record
    FROM sales_csv_lines
)
SELECT line_id, file_name, line_no,
       sum(starts_record::INTEGER) OVER (PARTITION BY file_name ORDER BY line_no
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - 1 AS record_no,
       starts_record
FROM q
