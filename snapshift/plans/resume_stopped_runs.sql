-- Latest run per feed and day that did not finish its change stage.
WITH e AS (SELECT DISTINCT * FROM load_runs),
latest AS (SELECT feed, feed_day, max(run_id) AS run_id FROM e GROUP BY feed, feed_day),
runs AS (
    SELECT e.feed, e.feed_day, e.run_id,
           bool_or(stage = 'validate' AND status = 'finished') AS v,
           bool_or(stage = 'stage' AND status = 'finished') AS s,
           bool_or(stage = 'changes' AND status = 'finished') AS c,
           bool_or(status = 'failed') AS failed,
           min(message) FILTER (WHERE status = 'failed') AS message
    FROM e JOIN latest USING (feed, feed_day, run_id) GROUP BY ALL
)
SELECT feed, feed_day, run_id,
       CASE WHEN s THEN 'stage' WHEN v THEN 'validate' END AS last_stage,
       CASE WHEN s THEN 'changes' ELSE 'validate' END AS resume_from,
       failed, message
FROM runs WHERE NOT c
