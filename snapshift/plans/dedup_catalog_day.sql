-- One good catalogue line per (feed_day, id text): the smallest line_id.
WITH v AS (
{catalog_line_verdicts}
), ranked AS (
    SELECT feed_day, f[1] AS id, f[2] AS prod, f[3] AS "desc", f[4] AS price, line_id,
           row_number() OVER (PARTITION BY feed_day, f[1] ORDER BY line_id) AS rn
    FROM v WHERE len(errors) = 0
)
SELECT feed_day, id, prod, "desc", price, line_id FROM ranked WHERE rn = 1
