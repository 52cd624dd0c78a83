-- uses: keyed_lines
SELECT DISTINCT ON (sales_channel, fulfilment, ship_service_level)
    channel_sk, sales_channel, fulfilment, fulfilled_by, ship_service_level
FROM keyed_lines
ORDER BY row_id
