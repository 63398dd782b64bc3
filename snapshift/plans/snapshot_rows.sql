-- Typed deliveries with their reasons: id NULL, price NULL, NaN or infinite.
SELECT *,
       list_filter([CASE WHEN id IS NULL THEN 'id-int DataTypeError' END,
                    CASE WHEN price IS NULL OR isnan(price) OR isinf(price) THEN 'price-double DataTypeError' END],
                   lambda x: x IS NOT NULL) AS errors
FROM catalog_snapshots
