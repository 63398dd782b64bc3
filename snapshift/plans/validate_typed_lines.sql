-- Verdict and reasons of every typed-feed line.
WITH c AS ({typed_line_verdicts}),
e AS (
    SELECT line_id, feed_day,
           CASE WHEN NOT counted THEN ['NO_COLUMN-column count doesnt match']
                ELSE list_filter([
                    CASE WHEN NOT id_ok THEN 'id-int DataTypeError' END,
                    CASE WHEN NOT prod1_ok THEN 'prod1-long DataTypeError' END,
                    CASE WHEN NOT prod2_ok THEN 'prod2-decimal DataTypeError' END,
                    CASE WHEN NOT prod3_ok THEN 'prod3-float DataTypeError' END,
                    CASE WHEN NOT prod4_ok THEN 'prod4-double DataTypeError' END,
                    CASE WHEN NOT active_ok THEN 'active-boolean DataTypeError' END,
                    CASE WHEN NOT date_ok THEN 'date-date DataTypeError' END,
                    CASE WHEN NOT timestamp_ok THEN 'timestamp-date DataTypeError' END], lambda x: x IS NOT NULL)
           END AS errors
    FROM c
)
SELECT line_id, feed_day, len(errors) = 0 AS good, errors FROM e
