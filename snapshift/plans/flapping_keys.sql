-- Ids absent on some feed day between two days they are present.
WITH days AS (SELECT feed_day, row_number() OVER (ORDER BY feed_day) AS d FROM (SELECT DISTINCT feed_day FROM catalog_lines)),
present AS (
    SELECT DISTINCT f[1] AS id, v.feed_day, days.d FROM ({catalog_line_verdicts}) v JOIN days USING (feed_day) WHERE len(errors) = 0
),
gaps AS (SELECT id, feed_day, d, d - lag(d) OVER (PARTITION BY id ORDER BY d) > 1 AS gap FROM present)
SELECT id, min(feed_day) AS first_day, max(feed_day) AS last_day, CAST(count(*) AS INTEGER) AS days_present,
       CAST(count(*) FILTER (WHERE gap) AS INTEGER) AS gaps
FROM gaps GROUP BY id HAVING count(*) FILTER (WHERE gap) > 0
