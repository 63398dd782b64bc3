-- Change rows of the typed-delivery load of every snapshot day, chained from
-- the latest run of the typed change output.
WITH s AS (
{snapshot_rows}
), ranked AS (
    SELECT snapshot_day, id, prod, "desc", price,
           row_number() OVER (PARTITION BY snapshot_day, id ORDER BY file_name, row_no) AS rn
    FROM s WHERE len(errors) = 0
), today AS (
    SELECT snapshot_day, id, prod, "desc", price FROM ranked WHERE rn = 1
), days AS (
    SELECT snapshot_day, lag(snapshot_day) OVER (ORDER BY snapshot_day) AS prev_day,
           CAST(snapshot_day + INTERVAL 1 DAY + INTERVAL 2 HOUR AS TIMESTAMP) AS t
    FROM (SELECT DISTINCT snapshot_day FROM catalog_snapshots)
), prev0 AS (
    SELECT DISTINCT id, prod, "desc", price FROM change_log
    WHERE run_id = (SELECT max(run_id) FROM change_log)
      AND valid_to = TIMESTAMP '9999-12-31 23:59:59' AND op <> 'D'
), baseline AS (
    SELECT d.snapshot_day AS run_day, p.id, p.prod, p."desc", p.price FROM days d, prev0 p WHERE d.prev_day IS NULL
    UNION ALL
    SELECT d.snapshot_day, t.id, t.prod, t."desc", t.price FROM days d JOIN today t ON t.snapshot_day = d.prev_day
)
SELECT n.snapshot_day AS run_day, n.id, n.prod, n."desc", n.price, d.t AS valid_from,
       TIMESTAMP '9999-12-31 23:59:59' AS valid_to,
       CASE WHEN EXISTS (SELECT 1 FROM baseline b WHERE b.run_day = n.snapshot_day AND b.id = n.id) THEN 'U' ELSE 'I' END AS op
FROM today n JOIN days d ON d.snapshot_day = n.snapshot_day
UNION ALL
SELECT b.run_day, b.id, b.prod, b."desc", b.price, d.t, TIMESTAMP '9999-12-31 23:59:59', 'D'
FROM baseline b JOIN days d ON d.snapshot_day = b.run_day
WHERE NOT EXISTS (SELECT 1 FROM today n WHERE n.snapshot_day = b.run_day AND n.id = b.id)
UNION ALL
SELECT b.run_day, b.id, b.prod, b."desc", b.price, d.t, d.t, 'U'
FROM baseline b JOIN days d ON d.snapshot_day = b.run_day
