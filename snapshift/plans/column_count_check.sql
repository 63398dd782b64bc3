-- Lines whose field count differs from their spec's column count.
WITH widths AS (
    SELECT feed, count(DISTINCT position) AS expected FROM column_specs GROUP BY feed
), lines AS (
    SELECT 'catalog' AS feed, line_id, line FROM catalog_lines
    UNION ALL SELECT 'typed', line_id, line FROM typed_lines
    UNION ALL SELECT 'stock', line_id, line FROM stock_lines
)
SELECT l.feed, l.line_id, l.line, CAST(len(string_split(regexp_replace(l.line, ',+$', ''), ',')) AS INTEGER) AS field_count,
       CAST(w.expected AS INTEGER) AS expected
FROM lines l JOIN widths w ON l.feed = w.feed
WHERE len(string_split(regexp_replace(l.line, ',+$', ''), ',')) <> w.expected
