-- Deleted and inserted rows of one run that alone hold the same texts.
WITH c AS (
{catalog_replay_rows}
), moved AS (
    SELECT *, count(*) OVER (PARTITION BY run_day, op, prod, "desc", price) AS alike FROM c WHERE op IN ('D', 'I')
)
SELECT d.run_day, d.id AS old_id, i.id AS new_id, d.prod, d."desc", d.price
FROM moved d JOIN moved i ON i.run_day = d.run_day AND i.prod = d.prod AND i."desc" = d."desc" AND i.price = d.price
WHERE d.op = 'D' AND i.op = 'I' AND d.alike = 1 AND i.alike = 1
