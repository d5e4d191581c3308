-- Lookup categories on two or more lines: winner and losers in line order.
SELECT category_name, count(*) AS line_count, count(DISTINCT percent) AS distinct_percents,
       arg_max(percent, line_no) AS winning_percent,
       list_slice(list(percent ORDER BY line_no), 1, count(*) - 1) AS losing_percents
FROM strength_lookup GROUP BY category_name HAVING count(*) >= 2
