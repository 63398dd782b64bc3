-- The streaming validation ends with every line's verdict.
SELECT line_id, feed_day, len(errors) = 0 AS good, errors FROM ({catalog_line_verdicts})
