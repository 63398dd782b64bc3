-- Every good first-day line stamped as an insert at the next day 02:00.
WITH v AS (
{catalog_line_verdicts}
)
SELECT line_id, f[1] AS id, f[2] AS prod, f[3] AS "desc", f[4] AS price,
       CAST(feed_day + INTERVAL 1 DAY + INTERVAL 2 HOUR AS TIMESTAMP) AS valid_from,
       TIMESTAMP '9999-12-31 23:59:59' AS valid_to, 'I' AS op
FROM v WHERE len(errors) = 0 AND feed_day = (SELECT min(feed_day) FROM catalog_lines)
