-- The typed change output as legacy text lines.
SELECT run_id,
       concat_ws(',', coalesce(CAST(id AS VARCHAR), ''), coalesce(prod, ''), coalesce("desc", ''),
                 coalesce(CAST(price AS VARCHAR), ''),
                 strftime(valid_from, '%Y-%m-%d_%H:%M:%S'),
                 CASE WHEN valid_to = TIMESTAMP '9999-12-31 23:59:59' THEN '9999-12-31 23:59:59'
                      ELSE strftime(valid_to, '%Y-%m-%d_%H:%M:%S') END,
                 op) AS line
FROM change_log
