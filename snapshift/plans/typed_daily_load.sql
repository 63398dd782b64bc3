-- The second feed day's run of the typed feed, after a first load of the first day.
SELECT id, prod, prod1, prod2, prod3, prod4, active, "date", "timestamp", valid_from, valid_to, op
FROM ({typed_replay_all_days})
WHERE run_day = (SELECT feed_day FROM (SELECT DISTINCT feed_day FROM typed_lines) ORDER BY feed_day LIMIT 1 OFFSET 1)
