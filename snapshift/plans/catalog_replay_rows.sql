-- Change rows of the daily catalogue load of every feed day.  Each day's
-- baseline is the previous feed day's deduplicated good rows (the current rows
-- its run left); the first day's is the latest earlier output.
WITH v AS (
{catalog_line_verdicts}
), ranked AS (
    SELECT feed_day, f[1] AS id, f[2] AS prod, f[3] AS "desc", f[4] AS price,
           row_number() OVER (PARTITION BY feed_day, f[1] ORDER BY line_id) AS rn
    FROM v WHERE len(errors) = 0
), today AS (
    SELECT feed_day, id, prod, "desc", price FROM ranked WHERE rn = 1
), days AS (
    SELECT feed_day, lag(feed_day) OVER (ORDER BY feed_day) AS prev_day,
           CAST(feed_day + INTERVAL 1 DAY + INTERVAL 2 HOUR AS TIMESTAMP) AS t
    FROM (SELECT DISTINCT feed_day FROM catalog_lines)
), prev0 AS (
{previous_current_rows}
), baseline AS (
    SELECT d.feed_day AS run_day, p.id, p.prod, p."desc", p.price FROM days d, prev0 p WHERE d.prev_day IS NULL
    UNION ALL
    SELECT d.feed_day, t.id, t.prod, t."desc", t.price FROM days d JOIN today t ON t.feed_day = d.prev_day
)
SELECT n.feed_day AS run_day, n.id, n.prod, n."desc", n.price, d.t AS valid_from,
       TIMESTAMP '9999-12-31 23:59:59' AS valid_to,
       CASE WHEN EXISTS (SELECT 1 FROM baseline b WHERE b.run_day = n.feed_day AND b.id = n.id) THEN 'U' ELSE 'I' END AS op
FROM today n JOIN days d ON d.feed_day = n.feed_day
UNION ALL
SELECT b.run_day, b.id, b.prod, b."desc", b.price, d.t, TIMESTAMP '9999-12-31 23:59:59', 'D'
FROM baseline b JOIN days d ON d.feed_day = b.run_day
WHERE NOT EXISTS (SELECT 1 FROM today n WHERE n.feed_day = b.run_day AND n.id = b.id)
UNION ALL
SELECT b.run_day, b.id, b.prod, b."desc", b.price, d.t, d.t, 'U'
FROM baseline b JOIN days d ON d.feed_day = b.run_day
