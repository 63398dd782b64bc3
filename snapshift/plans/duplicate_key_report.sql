-- Ids with two or more good lines on a feed day.
WITH v AS (
{catalog_line_verdicts}
)
SELECT feed_day, f[1] AS id, count(*) AS lines,
       count(DISTINCT (f[2], f[3], f[4])) AS versions, min(line_id) AS kept_line_id
FROM v WHERE len(errors) = 0
GROUP BY feed_day, f[1]
HAVING count(*) >= 2
