-- uses: keyed_rows
-- The keyed rows with the keys that the fact gives them: none where a field is missing.
SELECT * REPLACE (
    if(list_count(date_fields) = 1, date_sk, NULL) AS date_sk,
    if(list_count(product_fields) = 3, product_sk, NULL) AS product_sk,
    if(list_count(location_fields) = 3, location_sk, NULL) AS location_sk,
    if(list_count(channel_fields) = 3, channel_sk, NULL) AS channel_sk
)
FROM keyed_rows
