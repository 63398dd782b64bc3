-- Every converted good line of the first feed day stamped as an insert.
SELECT line_id, id, prod, prod1, prod2, prod3, prod4, active, "date", "timestamp",
       CAST(feed_day + INTERVAL 1 DAY + INTERVAL 2 HOUR AS TIMESTAMP) AS valid_from,
       TIMESTAMP '9999-12-31 23:59:59' AS valid_to, 'I' AS op
FROM ({typed_rows}) WHERE len(overflow) = 0 AND feed_day = (SELECT min(feed_day) FROM typed_lines)
