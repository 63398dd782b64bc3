-- After merging every run, the current table holds the last feed day's
-- deduplicated rows, all written by that day's run.
SELECT id, prod, "desc", price, CAST(feed_day + INTERVAL 1 DAY + INTERVAL 2 HOUR AS TIMESTAMP) AS updated_at
FROM ({dedup_catalog_day}) WHERE feed_day = (SELECT max(feed_day) FROM catalog_lines)
