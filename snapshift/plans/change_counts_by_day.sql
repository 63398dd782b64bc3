-- Change rows of each daily catalogue run by kind.
SELECT run_day,
       count(*) FILTER (WHERE op = 'I') AS inserts,
       count(*) FILTER (WHERE op = 'U' AND valid_to = TIMESTAMP '9999-12-31 23:59:59') AS open_updates,
       count(*) FILTER (WHERE op = 'U' AND valid_to = valid_from) AS closed_rows,
       count(*) FILTER (WHERE op = 'D') AS deletes,
       count(*) AS rows
FROM ({catalog_replay_rows}) GROUP BY run_day
