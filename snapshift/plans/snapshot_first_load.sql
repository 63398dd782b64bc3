-- Every good row of the first snapshot day stamped as an insert.
SELECT file_name, row_no, id, prod, "desc", price,
       CAST(snapshot_day + INTERVAL 1 DAY + INTERVAL 2 HOUR AS TIMESTAMP) AS valid_from,
       TIMESTAMP '9999-12-31 23:59:59' AS valid_to, 'I' AS op
FROM ({snapshot_rows})
WHERE len(errors) = 0 AND snapshot_day = (SELECT min(snapshot_day) FROM catalog_snapshots)
