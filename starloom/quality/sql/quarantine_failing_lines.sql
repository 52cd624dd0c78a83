-- uses: raw_lines
SELECT row_index AS row_id, order_id, sku, concat_ws(
    ',',
    if(order_id IS NULL, 'order_id', NULL),
    if(order_date >= DATE '2000-01-01', NULL, 'order_date'),
    if(status IS NULL, 'status', NULL),
    if(fulfilment IS NULL, 'fulfilment', NULL),
    if(sales_channel IS NULL, 'sales_channel', NULL),
    if(lower(ship_service_level) IN ('standard', 'expedited'), NULL, 'ship_service_level'),
    if(style IS NULL, 'style', NULL),
    if(sku IS NULL, 'sku', NULL),
    if(category IS NULL, 'category', NULL),
    if(size IS NULL, 'size', NULL),
    if(currency != 'INR', 'currency', NULL),
    if(ship_country != 'IN', 'ship_country', NULL),
    if(b2b IS NULL, 'b2b', NULL)
) AS failed_columns
FROM raw_lines
WHERE failed_columns != ''
