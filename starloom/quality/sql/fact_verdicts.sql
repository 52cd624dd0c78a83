-- uses: fact_sales, dim_date, dim_product, dim_location, dim_channel
-- For each fact row, whether it fails each test.
SELECT
    fact_sales_sk,
    order_id,
    order_status_sk,
    currency,
    COLUMNS(* EXCLUDE location_sk) IS NULL AS '\0/not_null',
    COLUMNS('^(quantity|amount|order_value)$') < 0 AS '\1/>= 0',
    currency != 'INR' AS 'currency/accepted_values',
    date_sk NOT IN (SELECT date_sk FROM dim_date) AS 'date_sk/relationships',
    product_sk NOT IN (SELECT product_sk FROM dim_product) AS 'product_sk/relationships',
    location_sk NOT IN (SELECT location_sk FROM dim_location) AS 'location_sk/relationships',
    channel_sk NOT IN (SELECT channel_sk FROM dim_channel) AS 'channel_sk/relationships',
    order_status_sk NOT IN (SELECT order_status_sk FROM dim_order_status)
        AS 'order_status_sk/relationships'
FROM fact_sales
