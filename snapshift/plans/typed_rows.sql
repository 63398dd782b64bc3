-- Good typed-feed lines converted to their declared types, with overflow flags.
WITH v AS ({validate_typed_lines}),
c AS ({typed_line_verdicts}),
conv AS (
    SELECT c.line_id, c.feed_day, c.f,
           TRY_CAST(f[4] AS DECIMAL(38, 18)) AS prod2, TRY_CAST(f[5] AS FLOAT) AS prod3, TRY_CAST(f[6] AS DOUBLE) AS prod4,
           CAST(strptime(substr(f[9], 1, 19), '%Y-%m-%dT%H:%M:%S') AS TIMESTAMP)
             + to_microseconds(CAST(rpad(regexp_extract(f[9], '\.([0-9]{1,3})', 1), 6, '0') AS BIGINT))
             - to_minutes(CASE WHEN f[9] LIKE '%Z' THEN 0
                               ELSE (CASE WHEN substr(f[9], length(f[9]) - 5, 1) = '-' THEN -1 ELSE 1 END)
                                    * (CAST(substr(f[9], length(f[9]) - 4, 2) AS INTEGER) * 60 + CAST(substr(f[9], length(f[9]) - 1, 2) AS INTEGER))
                          END) AS ts
    FROM c JOIN v USING (line_id) WHERE v.good
)
SELECT line_id, feed_day, CAST(f[1] AS INTEGER) AS id, f[2] AS prod, CAST(f[3] AS BIGINT) AS prod1, prod2, prod3, prod4,
       lower(f[7]) = 'true' AS active, CAST(f[8] AS DATE) AS "date", ts AS "timestamp",
       list_filter([CASE WHEN prod2 IS NULL THEN 'prod2-decimal DataTypeError' END,
                    CASE WHEN isinf(prod3) THEN 'prod3-float DataTypeError' END,
                    CASE WHEN isinf(prod4) THEN 'prod4-double DataTypeError' END], lambda x: x IS NOT NULL) AS overflow
FROM conv
