-- Files with lines received after D + 2 days 00:00.
WITH lines AS (
    SELECT 'catalog' AS feed, file_name, feed_day, received_at FROM catalog_lines
    UNION ALL SELECT 'typed', file_name, feed_day, received_at FROM typed_lines
    UNION ALL SELECT 'stock', file_name, feed_day, received_at FROM stock_lines
)
SELECT feed, file_name, min(feed_day) AS feed_day,
       count(*) FILTER (WHERE received_at > CAST(feed_day + INTERVAL 2 DAY AS TIMESTAMP)) AS late_lines,
       min(received_at) FILTER (WHERE received_at > CAST(feed_day + INTERVAL 2 DAY AS TIMESTAMP)) AS first_late_at
FROM lines GROUP BY feed, file_name
HAVING count(*) FILTER (WHERE received_at > CAST(feed_day + INTERVAL 2 DAY AS TIMESTAMP)) > 0
