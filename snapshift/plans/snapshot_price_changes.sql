-- Ids of the typed deliveries whose price changed from one snapshot day to the next.
WITH s AS ({snapshot_rows}),
d AS (
    SELECT snapshot_day, id, price FROM (
        SELECT *, row_number() OVER (PARTITION BY snapshot_day, id ORDER BY file_name, row_no) AS rn FROM s WHERE len(errors) = 0
    ) WHERE rn = 1
)
SELECT n.snapshot_day, n.id, o.price AS old_price, n.price AS new_price,
       CASE WHEN o.price = 0 THEN NULL ELSE (n.price - o.price) / o.price * 100 END AS pct_change
FROM d n JOIN d o ON o.snapshot_day = n.snapshot_day - 1 AND o.id = n.id
WHERE o.price <> n.price
