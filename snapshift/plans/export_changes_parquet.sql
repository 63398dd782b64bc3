-- The text change output as typed rows.
SELECT run_id, CAST(id AS INTEGER) AS id, prod, "desc", CAST(price AS DOUBLE) AS price, valid_from, valid_to, op
FROM ({parsed_change_lines})
