-- Files delivered more than once and their surplus lines.
WITH lines AS (
    SELECT 'catalog' AS feed, file_name, line_no, feed_day FROM catalog_lines
    UNION ALL SELECT 'typed', file_name, line_no, feed_day FROM typed_lines
    UNION ALL SELECT 'stock', file_name, line_no, feed_day FROM stock_lines
), per_line AS (
    SELECT feed, file_name, line_no, count(*) AS n, min(feed_day) AS feed_day FROM lines GROUP BY ALL
)
SELECT feed, file_name, min(feed_day) AS feed_day, max(n) AS copies, sum(n) - count(*) AS surplus_lines
FROM per_line GROUP BY feed, file_name HAVING max(n) > 1
