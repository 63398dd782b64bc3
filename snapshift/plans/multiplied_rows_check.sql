-- (run, id) pairs with more than one open or more than one closed row.
SELECT run_id, id, count(*) AS rows, count(*) FILTER (WHERE valid_to = TIMESTAMP '9999-12-31 23:59:59') AS open_rows
FROM ({parsed_change_lines}) GROUP BY run_id, id
HAVING count(*) FILTER (WHERE valid_to = TIMESTAMP '9999-12-31 23:59:59') > 1
    OR count(*) - count(*) FILTER (WHERE valid_to = TIMESTAMP '9999-12-31 23:59:59') > 1
