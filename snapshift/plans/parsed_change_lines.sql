-- The legacy text change output split into business and audit fields.
SELECT run_id,
       f[1] AS id, f[2] AS prod, f[3] AS "desc", f[4] AS price,
       coalesce(try_strptime(f[len(f) - 2], '%Y-%m-%d_%H:%M:%S'), try_strptime(f[len(f) - 2], '%Y-%m-%d %H:%M:%S')) AS valid_from,
       coalesce(try_strptime(f[len(f) - 1], '%Y-%m-%d_%H:%M:%S'), try_strptime(f[len(f) - 1], '%Y-%m-%d %H:%M:%S')) AS valid_to,
       f[len(f)] AS op
FROM (SELECT run_id, string_split(line, ',') AS f FROM change_lines)
