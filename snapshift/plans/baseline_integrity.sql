-- Problems of the latest text change output's rows.
WITH r AS (
    SELECT line, string_split(line, ',') AS f FROM change_lines WHERE run_id = (SELECT max(run_id) FROM change_lines)
), t AS (
    SELECT line, f, len(f) >= 7 AS long_enough,
           coalesce(try_strptime(f[len(f) - 2], '%Y-%m-%d_%H:%M:%S'), try_strptime(f[len(f) - 2], '%Y-%m-%d %H:%M:%S')) AS s,
           coalesce(try_strptime(f[len(f) - 1], '%Y-%m-%d_%H:%M:%S'), try_strptime(f[len(f) - 1], '%Y-%m-%d %H:%M:%S')) AS e
    FROM r
)
SELECT DISTINCT line, 'short line' AS problem FROM t WHERE NOT long_enough
UNION SELECT line, 'bad flag' FROM t WHERE long_enough AND f[len(f)] NOT IN ('I', 'U', 'D')
UNION SELECT line, 'bad time' FROM t WHERE long_enough AND (s IS NULL OR e IS NULL)
UNION SELECT line, 'ends before start' FROM t WHERE long_enough AND e < s
