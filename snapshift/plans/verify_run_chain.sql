-- Per output and run: rows the run before left open, rows this run closed, and those on one side only.
WITH c AS (
    SELECT 'text' AS output, run_id, id, prod, "desc", price, valid_from, valid_to, op FROM ({parsed_change_lines})
    UNION ALL
    SELECT 'typed', run_id, CAST(id AS VARCHAR), prod, "desc", CAST(price AS VARCHAR), valid_from, valid_to, op FROM change_log
),
runs AS (
    SELECT * FROM (
        SELECT output, run_id, lag(run_id) OVER (PARTITION BY output ORDER BY run_id) AS previous_run_id
        FROM (SELECT DISTINCT output, run_id FROM c)
    ) WHERE previous_run_id IS NOT NULL
),
left_open AS (
    SELECT DISTINCT r.output, r.run_id, id, prod, "desc", price FROM runs r JOIN c ON c.output = r.output AND c.run_id = r.previous_run_id
    WHERE valid_to = TIMESTAMP '9999-12-31 23:59:59' AND op <> 'D'
),
closed AS (
    SELECT DISTINCT r.output, r.run_id, id, prod, "desc", price FROM runs r JOIN c ON c.output = r.output AND c.run_id = r.run_id
    WHERE op = 'U' AND valid_to = valid_from
)
SELECT output, run_id, previous_run_id,
       (SELECT count(*) FROM left_open l WHERE l.output = r.output AND l.run_id = r.run_id) AS left_open,
       (SELECT count(*) FROM closed l WHERE l.output = r.output AND l.run_id = r.run_id) AS closed,
       (SELECT count(*) FROM (SELECT * FROM left_open EXCEPT SELECT * FROM closed) l WHERE l.output = r.output AND l.run_id = r.run_id) AS not_closed,
       (SELECT count(*) FROM (SELECT * FROM closed EXCEPT SELECT * FROM left_open) l WHERE l.output = r.output AND l.run_id = r.run_id) AS not_left_open
FROM runs r
