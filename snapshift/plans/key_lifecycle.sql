-- Each id's first and last feed day, days present and latest values.
WITH d AS (
{dedup_catalog_day}
)
SELECT id, min(feed_day) AS first_day, max(feed_day) AS last_day, CAST(count(*) AS INTEGER) AS days_present,
       arg_max(prod, feed_day) AS last_prod, arg_max("desc", feed_day) AS last_desc, arg_max(price, feed_day) AS last_price
FROM d GROUP BY id
