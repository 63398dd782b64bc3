-- Every stock line with its fields and the reasons it fails the five-column spec
-- (store_code string, sku string, qty int, unit_cost decimal, counted_on date<yyyy-MM-dd>).
WITH split AS (
    SELECT line_id, feed_day, line, string_split(regexp_replace(line, ',+$', ''), ',') AS f FROM stock_lines
)
SELECT line_id, feed_day, line, f,
       CASE WHEN len(f) <> 5 THEN ['NO_COLUMN-column count doesnt match']
            ELSE list_filter([
                CASE WHEN NOT (regexp_full_match(f[3], '[+-]?[0-9]+') AND TRY_CAST(f[3] AS INTEGER) IS NOT NULL) THEN 'qty-int DataTypeError' END,
                CASE WHEN NOT (regexp_full_match(f[4], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                               AND NOT (greatest(length(ltrim(regexp_extract(f[4], '^[+-]?([0-9]*)', 1) || regexp_extract(f[4], '^[+-]?[0-9]*\.([0-9]*)', 1), '0')), 1) > 2
                                        AND length(regexp_extract(f[4], '^[+-]?[0-9]*\.([0-9]*)', 1))
                                            - coalesce(TRY_CAST(NULLIF(regexp_extract(f[4], '[eE]([+-]?[0-9]+)$', 1), '') AS DOUBLE), 0) > 2))
                     THEN 'unit_cost-decimal DataTypeError' END,
                CASE WHEN NOT (regexp_full_match(f[5], '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(f[5], '%Y-%m-%d') IS NOT NULL)
                     THEN 'counted_on-date DataTypeError' END], lambda x: x IS NOT NULL)
       END AS errors
FROM split
