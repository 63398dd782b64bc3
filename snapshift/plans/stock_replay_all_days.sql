-- The stock feed day by day with its composite key: a first load, then
-- change capture against the previous day's current rows.
WITH r AS (
    SELECT line_id, feed_day, f[1] AS store_code, f[2] AS sku, f[3] AS qty, f[4] AS unit_cost, f[5] AS counted_on
    FROM ({stock_line_verdicts}) WHERE len(errors) = 0
),
days AS (
    SELECT feed_day, lag(feed_day) OVER (ORDER BY feed_day) AS prev_day,
           CAST(feed_day + INTERVAL 1 DAY + INTERVAL 2 HOUR AS TIMESTAMP) AS t
    FROM (SELECT DISTINCT feed_day FROM stock_lines)
),
today AS (
    SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY feed_day, store_code, sku ORDER BY line_id) AS rn FROM r) WHERE rn = 1
),
first_day AS (SELECT min(feed_day) AS d FROM days),
baseline AS (
    SELECT DISTINCT d.feed_day AS run_day, r.store_code, r.sku, r.qty, r.unit_cost, r.counted_on
    FROM days d JOIN r ON r.feed_day = d.prev_day WHERE d.prev_day = (SELECT d FROM first_day)
    UNION ALL
    SELECT d.feed_day, t.store_code, t.sku, t.qty, t.unit_cost, t.counted_on
    FROM days d JOIN today t ON t.feed_day = d.prev_day WHERE d.prev_day > (SELECT d FROM first_day)
)
SELECT r.feed_day AS run_day, store_code, sku, qty, unit_cost, counted_on, d.t AS valid_from,
       TIMESTAMP '9999-12-31 23:59:59' AS valid_to, 'I' AS op
FROM r JOIN days d USING (feed_day) WHERE r.feed_day = (SELECT d FROM first_day)
UNION ALL
SELECT n.feed_day, n.store_code, n.sku, n.qty, n.unit_cost, n.counted_on, d.t, TIMESTAMP '9999-12-31 23:59:59',
       CASE WHEN EXISTS (SELECT 1 FROM baseline b WHERE b.run_day = n.feed_day AND b.store_code = n.store_code AND b.sku = n.sku) THEN 'U' ELSE 'I' END
FROM today n JOIN days d USING (feed_day) WHERE n.feed_day > (SELECT d FROM first_day)
UNION ALL
SELECT b.run_day, b.store_code, b.sku, b.qty, b.unit_cost, b.counted_on, d.t, TIMESTAMP '9999-12-31 23:59:59', 'D'
FROM baseline b JOIN days d ON d.feed_day = b.run_day
WHERE NOT EXISTS (SELECT 1 FROM today n WHERE n.feed_day = b.run_day AND n.store_code = b.store_code AND n.sku = b.sku)
UNION ALL
SELECT b.run_day, b.store_code, b.sku, b.qty, b.unit_cost, b.counted_on, d.t, d.t, 'U'
FROM baseline b JOIN days d ON d.feed_day = b.run_day
