-- Quarantine records of every rejected typed-feed line.
SELECT t.line_id, t.feed_day, v.errors, t.line || ',error,' || array_to_string(v.errors, '|') AS record
FROM ({validate_typed_lines}) v JOIN typed_lines t USING (line_id) WHERE NOT v.good
