-- Lines of nine fields whose date field fails its check.
SELECT line_id, f[8] AS value FROM ({typed_line_verdicts}) WHERE counted AND NOT date_ok
