-- uses: linked_rows, mart_keys
SELECT dimension, missing_key, count(*) AS feed_rows, min(batch_no) AS first_batch
FROM (
    UNPIVOT (
        SELECT batch_no, COLUMNS('^(date|product|location|channel|order_status)_sk$') AS 'dim_\1'
        FROM linked_rows
        WHERE batch_no IS NOT NULL
    ) ON COLUMNS('^dim_') INTO NAME dimension VALUE missing_key
)
ANTI JOIN mart_keys ON model = dimension AND surrogate_key = missing_key
GROUP BY ALL
