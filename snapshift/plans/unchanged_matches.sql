-- Matched ids per run and those whose only closed row equals the open row.
WITH r AS ({catalog_replay_rows}),
per_id AS (
    SELECT run_day, id,
           count(*) FILTER (WHERE op = 'U' AND valid_to = TIMESTAMP '9999-12-31 23:59:59') AS opens,
           count(*) FILTER (WHERE op = 'U' AND valid_to = valid_from) AS closes,
           max((prod, "desc", price)) FILTER (WHERE op = 'U' AND valid_to = TIMESTAMP '9999-12-31 23:59:59') AS o,
           max((prod, "desc", price)) FILTER (WHERE op = 'U' AND valid_to = valid_from) AS c
    FROM r GROUP BY run_day, id
)
SELECT run_day, count(*) FILTER (WHERE opens > 0 AND closes > 0) AS matched,
       count(*) FILTER (WHERE opens > 0 AND closes = 1 AND o = c) AS unchanged
FROM per_id GROUP BY run_day
