-- Net changes per product between the runs of 2026-05-03 and 2026-05-10, from the state of every product after every run.
WITH s AS (
    SELECT as_of_day, id, struct_pack(prod := prod, d := "desc", price := price) AS state FROM (
{catalog_state_as_of}
    ) WHERE as_of_day >= DATE '2026-05-03'
), grid AS (
    SELECT i.id, d.as_of_day, s.state, lag(s.state) OVER (PARTITION BY i.id ORDER BY d.as_of_day) AS earlier
    FROM (SELECT DISTINCT id FROM s) i CROSS JOIN (SELECT DISTINCT as_of_day FROM s) d
    LEFT JOIN s ON s.id = i.id AND s.as_of_day = d.as_of_day
), sides AS (
    SELECT id, max(state) FILTER (as_of_day = DATE '2026-05-03') AS before, max(state) FILTER (as_of_day = DATE '2026-05-10') AS after,
           max(as_of_day) FILTER (as_of_day > DATE '2026-05-03' AND state IS DISTINCT FROM earlier) AS changed
    FROM grid GROUP BY id
), net AS (SELECT *, coalesce(after, before) AS now FROM sides WHERE before IS DISTINCT FROM after)
SELECT id, CASE WHEN before IS NULL THEN 'I' WHEN after IS NULL THEN 'D' ELSE 'U' END AS op,
       now.prod AS prod, now.d AS "desc", now.price AS price, CAST(changed + INTERVAL 1 DAY + INTERVAL 2 HOUR AS TIMESTAMP) AS valid_from
FROM net
