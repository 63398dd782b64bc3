-- Per feed and day: lines, good and bad lines, bad share and distinct good keys.
WITH v AS (
    SELECT 'catalog' AS feed, feed_day, len(errors) = 0 AS good, [f[1]] AS k FROM ({catalog_line_verdicts})
    UNION ALL SELECT 'typed', t.feed_day, t.good, [split_part(l.line, ',', 1)] FROM ({validate_typed_lines}) t JOIN typed_lines l USING (line_id)
    UNION ALL SELECT 'stock', feed_day, len(errors) = 0, [f[1], f[2]] FROM ({stock_line_verdicts})
)
SELECT feed, feed_day, count(*) AS lines, count(*) FILTER (WHERE good) AS good_lines, count(*) FILTER (WHERE NOT good) AS bad_lines,
       count(*) FILTER (WHERE NOT good) / count(*) AS bad_share, count(DISTINCT k) FILTER (WHERE good) AS distinct_keys
FROM v GROUP BY feed, feed_day
