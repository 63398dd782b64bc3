-- Lines of nine fields whose timestamp field fails its check.
SELECT line_id, f[9] AS value FROM ({typed_line_verdicts}) WHERE counted AND NOT timestamp_ok
