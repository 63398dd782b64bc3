-- Each current row of the stored text runs, once per unbroken series of runs that hold it.
WITH p AS (
{parsed_change_lines}
), runs AS (
    SELECT run_id, row_number() OVER (ORDER BY run_id) AS n, strptime(run_id, '%Y_%m_%d_%H_%M_%S') AS t FROM (SELECT DISTINCT run_id FROM p)
), state AS (
    SELECT DISTINCT n, id, prod, "desc", price FROM p JOIN runs USING (run_id) WHERE valid_to = TIMESTAMP '9999-12-31 23:59:59' AND op <> 'D'
), edges AS (
    SELECT *, n - 1 IS DISTINCT FROM lag(n) OVER w AS begins, n + 1 IS DISTINCT FROM lead(n) OVER w AS ends
    FROM state WINDOW w AS (PARTITION BY id, prod, "desc", price ORDER BY n)
), series AS (
    SELECT id, prod, "desc", price, n AS first, begins,
           min(CASE WHEN ends THEN n END) OVER (PARTITION BY id, prod, "desc", price ORDER BY n ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS last
    FROM edges
)
SELECT id, prod, "desc", price, f.t AS valid_from, coalesce(u.t, TIMESTAMP '9999-12-31 23:59:59') AS valid_to
FROM series JOIN runs f ON f.n = first LEFT JOIN runs u ON u.n = last + 1
WHERE begins
