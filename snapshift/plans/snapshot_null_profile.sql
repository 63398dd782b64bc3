-- Per snapshot day: rows, NULLs, odd prices and repeated ids.
SELECT snapshot_day, count(*) AS rows,
       count(*) FILTER (WHERE id IS NULL) AS null_id,
       count(*) FILTER (WHERE prod IS NULL) AS null_prod,
       count(*) FILTER (WHERE "desc" IS NULL) AS null_desc,
       count(*) FILTER (WHERE price IS NULL) AS null_price,
       count(*) FILTER (WHERE isnan(price) OR isinf(price)) AS nonfinite_price,
       count(*) FILTER (WHERE isfinite(price) AND price < 0) AS negative_price,
       count(id) - count(DISTINCT id) AS repeated_ids
FROM catalog_snapshots GROUP BY snapshot_day
