-- Current rows (open, not a tombstone) of the latest earlier text change output.
WITH p AS (
    SELECT run_id, string_split(line, ',') AS f FROM change_lines
), latest AS (
    SELECT * FROM p WHERE run_id = (SELECT max(run_id) FROM change_lines)
)
SELECT DISTINCT f[1] AS id, f[2] AS prod, f[3] AS "desc", f[4] AS price
FROM latest
WHERE f[len(f) - 1] = '9999-12-31 23:59:59' AND f[len(f)] <> 'D'
