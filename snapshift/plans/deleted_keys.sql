-- Previous rows whose id has no good line on the first feed day.
WITH today AS (
{catalog_first_day_rows}
), prev AS (
{previous_current_rows}
), v AS (
{catalog_line_verdicts}
), rejected AS (
    SELECT DISTINCT split_part(line, ',', 1) AS id FROM v
    WHERE len(errors) > 0 AND feed_day = (SELECT min(feed_day) FROM catalog_lines)
)
SELECT id, prod, "desc", price, id IN (SELECT id FROM rejected) AS rejected_today
FROM prev WHERE id NOT IN (SELECT id FROM today)
