-- Ids whose price changed in value from one feed day to the next.
WITH d AS ({dedup_catalog_day})
SELECT n.feed_day, n.id, o.price AS old_price, n.price AS new_price,
       CASE WHEN CAST(o.price AS DOUBLE) = 0 THEN NULL
            ELSE (CAST(n.price AS DOUBLE) - CAST(o.price AS DOUBLE)) / CAST(o.price AS DOUBLE) * 100 END AS pct_change
FROM d n JOIN d o ON o.feed_day = n.feed_day - 1 AND o.id = n.id
WHERE CAST(o.price AS DOUBLE) <> CAST(n.price AS DOUBLE)
