-- Lines of nine fields whose prod1 field fails its check.
SELECT line_id, f[3] AS value FROM ({typed_line_verdicts}) WHERE counted AND NOT prod1_ok
