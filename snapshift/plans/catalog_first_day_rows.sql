-- Deduplicated good catalogue rows of the first feed day.
SELECT id, prod, "desc", price, line_id FROM (
{dedup_catalog_day}
) WHERE feed_day = (SELECT min(feed_day) FROM catalog_lines)
