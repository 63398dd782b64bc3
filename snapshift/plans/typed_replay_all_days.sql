-- The typed feed day by day: a first load, then change capture against the
-- previous day's current rows.
WITH r AS (SELECT * FROM ({typed_rows}) WHERE len(overflow) = 0),
days AS (
    SELECT feed_day, lag(feed_day) OVER (ORDER BY feed_day) AS prev_day,
           CAST(feed_day + INTERVAL 1 DAY + INTERVAL 2 HOUR AS TIMESTAMP) AS t
    FROM (SELECT DISTINCT feed_day FROM typed_lines)
),
today AS (
    SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY feed_day, id ORDER BY line_id) AS rn FROM r) WHERE rn = 1
),
first_day AS (SELECT min(feed_day) AS d FROM days),
baseline AS (
    SELECT DISTINCT d.feed_day AS run_day, r.id, r.prod, r.prod1, r.prod2, r.prod3, r.prod4, r.active, r."date", r."timestamp"
    FROM days d JOIN r ON r.feed_day = d.prev_day WHERE d.prev_day = (SELECT d FROM first_day)
    UNION ALL
    SELECT d.feed_day, t.id, t.prod, t.prod1, t.prod2, t.prod3, t.prod4, t.active, t."date", t."timestamp"
    FROM days d JOIN today t ON t.feed_day = d.prev_day WHERE d.prev_day > (SELECT d FROM first_day)
)
SELECT r.feed_day AS run_day, r.id, r.prod, r.prod1, r.prod2, r.prod3, r.prod4, r.active, r."date", r."timestamp",
       d.t AS valid_from, TIMESTAMP '9999-12-31 23:59:59' AS valid_to, 'I' AS op
FROM r JOIN days d USING (feed_day) WHERE r.feed_day = (SELECT d FROM first_day)
UNION ALL
SELECT n.feed_day, n.id, n.prod, n.prod1, n.prod2, n.prod3, n.prod4, n.active, n."date", n."timestamp", d.t,
       TIMESTAMP '9999-12-31 23:59:59',
       CASE WHEN EXISTS (SELECT 1 FROM baseline b WHERE b.run_day = n.feed_day AND b.id = n.id) THEN 'U' ELSE 'I' END
FROM today n JOIN days d USING (feed_day) WHERE n.feed_day > (SELECT d FROM first_day)
UNION ALL
SELECT b.run_day, b.id, b.prod, b.prod1, b.prod2, b.prod3, b.prod4, b.active, b."date", b."timestamp", d.t, TIMESTAMP '9999-12-31 23:59:59', 'D'
FROM baseline b JOIN days d ON d.feed_day = b.run_day
WHERE NOT EXISTS (SELECT 1 FROM today n WHERE n.feed_day = b.run_day AND n.id = b.id)
UNION ALL
SELECT b.run_day, b.id, b.prod, b.prod1, b.prod2, b.prod3, b.prod4, b.active, b."date", b."timestamp", d.t, d.t, 'U'
FROM baseline b JOIN days d ON d.feed_day = b.run_day
