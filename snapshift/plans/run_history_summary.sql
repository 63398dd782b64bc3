-- Start, end, finished stages and outcome of every load run.
WITH e AS (SELECT DISTINCT * FROM load_runs)
SELECT run_id, feed, feed_day, min(event_at) AS started_at, max(event_at) AS ended_at,
       list_filter(['validate', 'stage', 'changes'],
                   lambda s: list_contains(list(stage) FILTER (WHERE status = 'finished'), s)) AS stages_finished,
       CASE WHEN bool_or(stage = 'changes' AND status = 'finished') THEN 'finished'
            WHEN bool_or(status = 'failed') THEN 'failed' ELSE 'stopped' END AS outcome
FROM e GROUP BY run_id, feed, feed_day
