-- Quarantine records of every rejected catalogue line.
SELECT line_id, feed_day, line, errors, line || ',error,' || array_to_string(errors, '|') AS record
FROM ({catalog_line_verdicts}) WHERE len(errors) > 0
