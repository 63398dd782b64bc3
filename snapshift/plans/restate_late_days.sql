-- Change rows that the catalogue's runs gave without the lines that arrived after them, against those with all lines.
-- A late line is emptied, which rejects it, so that a day of late lines alone still has its run.
WITH published AS (
    SELECT * FROM (
        WITH catalog_lines AS (
            SELECT line_id, feed_day, file_name, line_no, received_at,
                   CASE WHEN received_at > feed_day + INTERVAL 1 DAY + INTERVAL 2 HOUR THEN '' ELSE line END AS line
            FROM main.catalog_lines
        )
        SELECT * FROM (
{catalog_replay_rows}
        )
    )
), correct AS (
{catalog_replay_rows}
)
SELECT 'retract' AS action, * FROM (SELECT * FROM published EXCEPT SELECT * FROM correct)
UNION ALL
SELECT 'add', * FROM (SELECT * FROM correct EXCEPT SELECT * FROM published)
