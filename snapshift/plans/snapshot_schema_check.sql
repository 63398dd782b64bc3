-- Each declared column of the typed deliveries, its delivered type and whether it fits.
WITH delivered AS (
    SELECT column_name,
           CASE WHEN column_type = 'INTEGER' THEN 'int' WHEN column_type = 'BIGINT' THEN 'long'
                WHEN column_type = 'DOUBLE' THEN 'double' WHEN column_type = 'FLOAT' THEN 'float'
                WHEN column_type LIKE 'DECIMAL%' THEN 'decimal' WHEN column_type = 'BOOLEAN' THEN 'boolean'
                WHEN column_type = 'DATE' THEN 'date' WHEN column_type LIKE 'TIMESTAMP%' THEN 'timestamp'
                WHEN column_type = 'VARCHAR' THEN 'string' ELSE lower(column_type) END AS found_type
    FROM (DESCRIBE catalog_snapshots)
), spec AS (
    SELECT DISTINCT position, column_name, type_word FROM column_specs WHERE feed = 'catalog_snapshots'
)
SELECT s.column_name, s.type_word, d.found_type,
       coalesce(CASE WHEN s.type_word IN ('int', 'long', 'double', 'float', 'decimal', 'boolean') THEN d.found_type = s.type_word
                     WHEN regexp_full_match(s.type_word, '(date|timestamp)<.*>') THEN d.found_type IN ('date', 'timestamp')
                     ELSE d.found_type = 'string' END, false) AS ok
FROM spec s LEFT JOIN delivered d USING (column_name)
