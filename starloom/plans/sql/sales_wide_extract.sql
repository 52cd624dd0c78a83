-- uses: fact_sales, dim_date, dim_product, dim_location, dim_channel
SELECT
    fact_sales_sk, order_id, order_date, year, month, is_weekday, sku, style, category, size,
    ship_city, ship_state, ship_postal_code, sales_channel, fulfilment, ship_service_level,
    order_status, courier_status, is_cancelled, b2b, quantity, amount, order_value
FROM fact_sales
LEFT JOIN dim_date USING (date_sk)
LEFT JOIN dim_product USING (product_sk)
LEFT JOIN dim_location USING (location_sk)
LEFT JOIN dim_channel USING (channel_sk)
LEFT JOIN dim_order_status USING (order_status_sk)
