SELECT
    md5(
        ifnull(order_id, '_dbt_utils_surrogate_key_null_')
        || '-' || ifnull(sku, '_dbt_utils_surrogate_key_null_')
    ) AS fact_sales_sk,
    (SELECT min(date_sk) FROM market_dates WHERE order_date = line.order_date) AS date_sk,
    (
        SELECT min(product_sk) FROM market_products
        WHERE sku = line.sku AND style = line.style AND size = line.size
    ) AS product_sk,
    (
        SELECT min(location_sk) FROM market_locations
        WHERE ship_city = line.ship_city AND ship_state = line.ship_state
            AND ship_postal_code = line.ship_postal_code
    ) AS location_sk,
    (
        SELECT min(channel_sk) FROM market_channels
        WHERE sales_channel = line.sales_channel AND fulfilment = line.fulfilment
            AND ship_service_level = line.ship_service_level
    ) AS channel_sk,
    (
        SELECT min(order_status_sk) FROM market_statuses
        WHERE order_status = line.order_status AND is_cancelled = line.is_cancelled
            AND ifnull(courier_status, 'unknown') = ifnull(line.courier_status, 'unknown')
    ) AS order_status_sk,
    order_id, promotion_id, b2b, currency, order_value, quantity, amount
FROM market_lines AS line
