-- Integer values written as several id texts among good lines.
WITH v AS (
{catalog_line_verdicts}
)
SELECT CAST(f[1] AS INTEGER) AS value, list_sort(list_distinct(list(f[1]))) AS texts, count(*) AS lines
FROM v WHERE len(errors) = 0 GROUP BY CAST(f[1] AS INTEGER)
HAVING count(DISTINCT f[1]) > 1
