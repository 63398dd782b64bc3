-- Change rows of the daily catalogue load of the first feed day against the
-- latest earlier output, run at the next day 02:00.
WITH v AS (
{catalog_line_verdicts}
), d AS (SELECT min(feed_day) AS day FROM catalog_lines),
today AS (
    SELECT id, prod, "desc", price FROM (
        SELECT f[1] AS id, f[2] AS prod, f[3] AS "desc", f[4] AS price,
               row_number() OVER (PARTITION BY f[1] ORDER BY line_id) AS rn
        FROM v WHERE len(errors) = 0 AND feed_day = (SELECT day FROM d)
    ) WHERE rn = 1
), prev AS (
{previous_current_rows}
), t AS (SELECT CAST((SELECT day FROM d) + INTERVAL 1 DAY + INTERVAL 2 HOUR AS TIMESTAMP) AS t)
SELECT id, prod, "desc", price, (SELECT t FROM t) AS valid_from, TIMESTAMP '9999-12-31 23:59:59' AS valid_to,
       CASE WHEN id IN (SELECT id FROM prev) THEN 'U' ELSE 'I' END AS op
FROM today
UNION ALL
SELECT id, prod, "desc", price, (SELECT t FROM t), TIMESTAMP '9999-12-31 23:59:59', 'D'
FROM prev WHERE id NOT IN (SELECT id FROM today)
UNION ALL
SELECT id, prod, "desc", price, (SELECT t FROM t), (SELECT t FROM t), 'U'
FROM prev
