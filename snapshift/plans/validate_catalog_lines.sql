-- Verdict and reasons of every catalogue line.
WITH v AS (
{catalog_line_verdicts}
)
SELECT line_id, feed_day, line, len(errors) = 0 AS good, errors FROM v
