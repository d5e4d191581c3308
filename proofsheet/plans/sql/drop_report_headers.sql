-- Sheet rows whose first cell is present, non-empty and not 'City'.
SELECT file_name, row_idx, cells FROM report_cells
WHERE len(cells) >= 1 AND cells[1] IS NOT NULL AND cells[1] <> '' AND cells[1] <> 'City'
