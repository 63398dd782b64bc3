-- Staged form of every good catalogue line.
SELECT line_id, feed_day, f[1] AS id, f[2] AS prod, f[3] AS "desc", f[4] AS price,
       CAST(f[1] AS INTEGER) AS id_value, CAST(f[4] AS DOUBLE) AS price_value
FROM ({catalog_line_verdicts}) WHERE len(errors) = 0
