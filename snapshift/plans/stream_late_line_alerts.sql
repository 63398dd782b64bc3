-- Lines received after D + 2 days 00:00, with whole minutes late.
SELECT line_id, feed_day, file_name, received_at,
       CAST(floor(epoch(received_at - CAST(feed_day + INTERVAL 2 DAY AS TIMESTAMP)) / 60) AS BIGINT) AS minutes_late
FROM catalog_lines WHERE received_at > CAST(feed_day + INTERVAL 2 DAY AS TIMESTAMP)
