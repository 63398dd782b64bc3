-- Every catalogue line with its fields and all reasons it fails the
-- four-column spec (id int, prod string, desc string, price double).
WITH split AS (
    SELECT line_id, feed_day, file_name, line,
           string_split(regexp_replace(line, ',+$', ''), ',') AS f
    FROM catalog_lines
),
checked AS (
    SELECT *,
           regexp_full_match(f[1], '[+-]?[0-9]+') AND TRY_CAST(f[1] AS INTEGER) IS NOT NULL AS id_ok,
           regexp_full_match(f[4], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
           AND NOT (
               greatest(length(ltrim(regexp_extract(f[4], '^[+-]?([0-9]*)', 1)
                                     || regexp_extract(f[4], '^[+-]?[0-9]*\.([0-9]*)', 1), '0')), 1) > 2
               AND length(regexp_extract(f[4], '^[+-]?[0-9]*\.([0-9]*)', 1))
                   - coalesce(TRY_CAST(NULLIF(regexp_extract(f[4], '[eE]([+-]?[0-9]+)$', 1), '') AS DOUBLE), 0) > 2
           ) AS price_ok
    FROM split
)
SELECT line_id, feed_day, file_name, line, f,
       CASE WHEN len(f) <> 4 THEN ['NO_COLUMN-column count doesnt match']
            ELSE list_filter([CASE WHEN NOT id_ok THEN 'id-int DataTypeError' END,
                              CASE WHEN NOT price_ok THEN 'price-double DataTypeError' END],
                             lambda x: x IS NOT NULL)
       END AS errors
FROM checked
