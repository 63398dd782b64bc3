-- Verdicts of the three text feeds under their declared specs.
SELECT 'catalog' AS feed, line_id, len(errors) = 0 AS good, errors FROM ({catalog_line_verdicts})
UNION ALL SELECT 'typed', line_id, good, errors FROM ({validate_typed_lines})
UNION ALL SELECT 'stock', line_id, len(errors) = 0, errors FROM ({stock_line_verdicts})
