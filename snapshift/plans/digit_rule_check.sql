-- Decimal, float and double fields of nine-field typed lines that fail the digit rule.
SELECT line_id, 'prod2' AS column_name, 'decimal' AS label, f[4] AS value FROM ({typed_line_verdicts}) WHERE counted AND NOT prod2_ok
UNION ALL
SELECT line_id, 'prod3', 'float', f[5] FROM ({typed_line_verdicts}) WHERE counted AND NOT prod3_ok
UNION ALL
SELECT line_id, 'prod4', 'double', f[6] FROM ({typed_line_verdicts}) WHERE counted AND NOT prod4_ok
