-- Lines equal to their feed's header.
WITH headers AS (
    SELECT feed, string_agg(column_name, ',' ORDER BY position) AS header
    FROM (SELECT DISTINCT feed, position, column_name FROM column_specs) GROUP BY feed
), lines AS (
    SELECT 'catalog' AS feed, file_name, line_no, line_id, line FROM catalog_lines
    UNION ALL SELECT 'typed', file_name, line_no, line_id, line FROM typed_lines
    UNION ALL SELECT 'stock', file_name, line_no, line_id, line FROM stock_lines
)
SELECT l.feed, l.file_name, l.line_no, l.line_id FROM lines l JOIN headers h ON l.feed = h.feed AND l.line = h.header
