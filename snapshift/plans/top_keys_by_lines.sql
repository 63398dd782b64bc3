-- The ten ids with the most good lines over all days.
WITH v AS (
{catalog_line_verdicts}
), c AS (
    SELECT f[1] AS id, count(*) AS lines FROM v WHERE len(errors) = 0 GROUP BY f[1]
)
SELECT CAST(row_number() OVER (ORDER BY lines DESC, id) AS INTEGER) AS rank, id, lines
FROM c ORDER BY lines DESC, id LIMIT 10
