-- A scorecard per delivered file of the three text feeds.
WITH v AS (
    SELECT 'catalog' AS feed, c.file_name, c.feed_day, c.line, c.received_at, v.errors
    FROM ({catalog_line_verdicts}) v JOIN catalog_lines c USING (line_id)
    UNION ALL
    SELECT 'typed', t.file_name, t.feed_day, t.line, t.received_at, x.errors
    FROM ({validate_typed_lines}) x JOIN typed_lines t USING (line_id)
    UNION ALL
    SELECT 'stock', s.file_name, s.feed_day, s.line, s.received_at, x.errors
    FROM ({stock_line_verdicts}) x JOIN stock_lines s USING (line_id)
), headers AS (
    SELECT feed, string_agg(column_name, ',' ORDER BY position) AS header
    FROM (SELECT DISTINCT feed, position, column_name FROM column_specs) GROUP BY feed
), per_file AS (
    SELECT v.feed, file_name, min(feed_day) AS feed_day, count(*) AS lines,
           count(*) FILTER (WHERE len(errors) > 0) AS bad_lines,
           count(*) FILTER (WHERE line = h.header) AS header_lines,
           count(*) FILTER (WHERE received_at > CAST(feed_day + INTERVAL 2 DAY AS TIMESTAMP)) AS late_lines
    FROM v JOIN headers h ON h.feed = v.feed GROUP BY v.feed, file_name
), copies AS (
    SELECT feed, file_name, max(n) AS copies FROM (
        SELECT 'catalog' AS feed, file_name, line_no, count(*) AS n FROM catalog_lines GROUP BY ALL
        UNION ALL SELECT 'typed', file_name, line_no, count(*) FROM typed_lines GROUP BY ALL
        UNION ALL SELECT 'stock', file_name, line_no, count(*) FROM stock_lines GROUP BY ALL
    ) GROUP BY feed, file_name
), reasons AS (
    SELECT feed, file_name, reason, count(*) AS n FROM (SELECT feed, file_name, unnest(errors) AS reason FROM v) GROUP BY ALL
), top AS (
    SELECT feed, file_name, reason AS top_reason FROM (
        SELECT *, row_number() OVER (PARTITION BY feed, file_name ORDER BY n DESC, reason) AS rk FROM reasons
    ) WHERE rk = 1
)
SELECT p.feed, p.file_name, p.feed_day, p.lines, p.bad_lines, p.bad_lines / p.lines AS bad_share,
       p.header_lines, p.late_lines, c.copies, t.top_reason
FROM per_file p JOIN copies c USING (feed, file_name) LEFT JOIN top t USING (feed, file_name)
