-- uses: cleaned_rows
-- The cleaned rows with the surrogate key that their values have in each mart.
SELECT *, md5(array_to_string(
    [ifnull(field, '_dbt_utils_surrogate_key_null_') FOR field IN COLUMNS('(.*)_fields')], '-'
)) AS '\1_sk'
FROM (
    SELECT
        *,
        [order_id, sku] AS fact_sales_fields,
        [order_date::TEXT] AS date_fields,
        [sku, style, size] AS product_fields,
        [ship_city, ship_state, ship_postal_code::TEXT] AS location_fields,
        [sales_channel, fulfilment, ship_service_level] AS channel_fields,
        [order_status, courier_status, is_cancelled::TEXT] AS order_status_fields
    FROM cleaned_rows
)
