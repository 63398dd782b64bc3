-- Rejected catalogue lines per feed day and reason.
WITH v AS (
{catalog_line_verdicts}
)
SELECT feed_day, reason, count(*) AS lines
FROM (SELECT feed_day, unnest(errors) AS reason FROM v)
GROUP BY feed_day, reason
