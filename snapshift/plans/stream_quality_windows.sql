-- Lines and rejected lines per hour of arrival.
SELECT date_trunc('hour', received_at) AS window_start, count(*) AS lines, count(*) FILTER (WHERE len(errors) > 0) AS bad_lines
FROM ({catalog_line_verdicts}) v JOIN catalog_lines c USING (line_id)
WHERE c.received_at IS NOT NULL GROUP BY 1
