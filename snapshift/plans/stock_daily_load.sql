-- The second feed day's run of the stock feed, after a first load of the first day.
SELECT store_code, sku, qty, unit_cost, counted_on, valid_from, valid_to, op
FROM ({stock_replay_all_days})
WHERE run_day = (SELECT feed_day FROM (SELECT DISTINCT feed_day FROM stock_lines) ORDER BY feed_day LIMIT 1 OFFSET 1)
