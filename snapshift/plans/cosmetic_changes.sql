-- Day-to-day updates that differ only in letter case or surrounding white space.
WITH d AS ({dedup_catalog_day}),
pairs AS (
    SELECT n.feed_day, n.id, o.prod AS old_prod, n.prod AS new_prod, o."desc" AS old_desc, n."desc" AS new_desc,
           o.price AS old_price, n.price AS new_price
    FROM d n JOIN d o ON o.feed_day = n.feed_day - 1 AND o.id = n.id
)
SELECT feed_day, id, old_prod, new_prod, old_desc, new_desc FROM pairs
WHERE (old_prod, old_desc, old_price) IS DISTINCT FROM (new_prod, new_desc, new_price)
  AND lower(regexp_replace(old_prod, '^\s+|\s+$', '', 'g')) = lower(regexp_replace(new_prod, '^\s+|\s+$', '', 'g'))
  AND lower(regexp_replace(old_desc, '^\s+|\s+$', '', 'g')) = lower(regexp_replace(new_desc, '^\s+|\s+$', '', 'g'))
  AND lower(regexp_replace(old_price, '^\s+|\s+$', '', 'g')) = lower(regexp_replace(new_price, '^\s+|\s+$', '', 'g'))
