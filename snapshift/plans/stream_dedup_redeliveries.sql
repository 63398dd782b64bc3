-- The first delivery (smallest line_id) of each file line.
SELECT file_name, line_no, line_id, feed_day, line FROM (
    SELECT *, row_number() OVER (PARTITION BY file_name, line_no ORDER BY line_id) AS rn FROM catalog_lines
) WHERE rn = 1
