-- Rows per output, run and change kind.
SELECT 'text' AS output, run_id, op, count(*) AS rows,
       count(*) FILTER (WHERE valid_to = TIMESTAMP '9999-12-31 23:59:59') AS open_rows, count(DISTINCT id) AS distinct_ids
FROM ({parsed_change_lines}) GROUP BY run_id, op
UNION ALL
SELECT 'typed', run_id, op, count(*), count(*) FILTER (WHERE valid_to = TIMESTAMP '9999-12-31 23:59:59'), count(DISTINCT id)
FROM change_log GROUP BY run_id, op
