-- Failing values of each checked typed-feed column, with the three most frequent.
WITH c AS ({typed_line_verdicts}),
fails AS (
    SELECT 'id' AS column_name, f[1] AS value FROM c WHERE counted AND NOT id_ok
    UNION ALL SELECT 'prod1', f[3] FROM c WHERE counted AND NOT prod1_ok
    UNION ALL SELECT 'prod2', f[4] FROM c WHERE counted AND NOT prod2_ok
    UNION ALL SELECT 'prod3', f[5] FROM c WHERE counted AND NOT prod3_ok
    UNION ALL SELECT 'prod4', f[6] FROM c WHERE counted AND NOT prod4_ok
    UNION ALL SELECT 'active', f[7] FROM c WHERE counted AND NOT active_ok
    UNION ALL SELECT 'date', f[8] FROM c WHERE counted AND NOT date_ok
    UNION ALL SELECT 'timestamp', f[9] FROM c WHERE counted AND NOT timestamp_ok
),
counts AS (SELECT column_name, value, count(*) AS n FROM fails GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value) AS rk FROM counts),
cols AS (SELECT unnest(['id', 'prod1', 'prod2', 'prod3', 'prod4', 'active', 'date', 'timestamp']) AS column_name)
SELECT cols.column_name, coalesce(sum(n), 0) AS failures, count(value) AS distinct_values,
       coalesce(list(value ORDER BY rk) FILTER (WHERE rk <= 3), []) AS top_values
FROM cols LEFT JOIN ranked USING (column_name) GROUP BY cols.column_name
