-- Every typed-feed line with its fields and per-column verdicts under the
-- nine-column spec.
WITH split AS (
    SELECT line_id, feed_day, line, string_split(regexp_replace(line, ',+$', ''), ',') AS f FROM typed_lines
), nums AS (
    SELECT line_id, col, v,
           regexp_full_match(v, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
           AND NOT (
               greatest(length(ltrim(regexp_extract(v, '^[+-]?([0-9]*)', 1) || regexp_extract(v, '^[+-]?[0-9]*\.([0-9]*)', 1), '0')), 1) > 2
               AND length(regexp_extract(v, '^[+-]?[0-9]*\.([0-9]*)', 1))
                   - coalesce(TRY_CAST(NULLIF(regexp_extract(v, '[eE]([+-]?[0-9]+)$', 1), '') AS DOUBLE), 0) > 2
           ) AS ok
    FROM (SELECT line_id, unnest(['prod2', 'prod3', 'prod4']) AS col, unnest([f[4], f[5], f[6]]) AS v FROM split WHERE len(f) = 9)
), digit AS (
    SELECT line_id, bool_and(ok) FILTER (WHERE col = 'prod2') AS p2, bool_and(ok) FILTER (WHERE col = 'prod3') AS p3,
           bool_and(ok) FILTER (WHERE col = 'prod4') AS p4
    FROM nums GROUP BY line_id
)
SELECT s.line_id, s.feed_day, s.line, s.f, len(s.f) = 9 AS counted,
       regexp_full_match(f[1], '[+-]?[0-9]+') AND TRY_CAST(f[1] AS INTEGER) IS NOT NULL AS id_ok,
       regexp_full_match(f[3], '[+-]?[0-9]+') AND TRY_CAST(f[3] AS BIGINT) IS NOT NULL AS prod1_ok,
       d.p2 AS prod2_ok, d.p3 AS prod3_ok, d.p4 AS prod4_ok,
       lower(f[7]) IN ('true', 'false') AS active_ok,
       regexp_full_match(f[8], '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(f[8], '%Y-%m-%d') IS NOT NULL AS date_ok,
       regexp_full_match(f[9], '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{1,3}(Z|[+-][0-9]{2}:[0-9]{2})')
       AND try_strptime(substr(f[9], 1, 19), '%Y-%m-%dT%H:%M:%S') IS NOT NULL AS timestamp_ok
FROM split s LEFT JOIN digit d USING (line_id)
