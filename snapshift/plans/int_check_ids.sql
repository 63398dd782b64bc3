-- First fields of catalogue and typed lines of the right width that fail the 32-bit check.
SELECT 'catalog' AS feed, line_id, f[1] AS value FROM ({catalog_line_verdicts})
WHERE len(f) = 4 AND NOT (regexp_full_match(f[1], '[+-]?[0-9]+') AND TRY_CAST(f[1] AS INTEGER) IS NOT NULL)
UNION ALL
SELECT 'typed', line_id, f[1] FROM ({typed_line_verdicts}) WHERE counted AND NOT id_ok
