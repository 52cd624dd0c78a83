-- uses: dim_date, dim_product, dim_location, dim_channel, fact_lines
-- The surrogate key and the hashed fields of every row of every mart.
SELECT 'dim_date' AS model, date_sk AS surrogate_key, [order_date::TEXT] AS fields FROM dim_date
UNION ALL SELECT 'dim_product', product_sk, [sku, style, size] FROM dim_product
UNION ALL SELECT 'dim_location', location_sk, [ship_city, ship_state, ship_postal_code::TEXT]
FROM dim_location
UNION ALL SELECT 'dim_channel', channel_sk, [sales_channel, fulfilment, ship_service_level]
FROM dim_channel
UNION ALL SELECT 'dim_order_status', order_status_sk, [order_status, courier_status]
FROM dim_order_status
UNION ALL SELECT 'fact_sales', fact_sales_sk, [order_id, sku] FROM fact_lines
