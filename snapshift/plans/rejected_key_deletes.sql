-- Per run: deleted ids, and those whose text starts a rejected line of that day.
WITH r AS ({catalog_replay_rows}),
v AS ({catalog_line_verdicts}),
deleted AS (SELECT DISTINCT run_day, id FROM r WHERE op = 'D'),
rejected AS (SELECT DISTINCT feed_day, split_part(line, ',', 1) AS id FROM v WHERE len(errors) > 0)
SELECT d.run_day, count(*) AS deleted_ids, count(x.id) AS rejected_ids
FROM deleted d LEFT JOIN rejected x ON x.feed_day = d.run_day AND x.id = d.id
GROUP BY d.run_day
