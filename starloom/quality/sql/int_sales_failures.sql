-- uses: int_sales
UNPIVOT (
    SELECT
        count(*) - count(COLUMNS([
            'row_id', 'order_id', 'order_date', 'order_status', 'quantity', 'amount', 'order_value',
            'currency', 'is_cancelled', 'ship_city', 'ship_state', 'ship_country', 'sku',
            'fulfilment', 'sales_channel'
        ])) AS 'int_sales/\0/not_null',
        count(if(COLUMNS('^(quantity|amount|order_value)$') < 0, 1, NULL)) AS 'int_sales/\1/>= 0',
        count(DISTINCT nullif(currency, 'INR')) AS 'int_sales/currency/accepted_values',
        count(DISTINCT order_status) FILTER (order_status NOT IN (
            'pending', 'shipped', 'delivered', 'returned', 'exception', 'cancelled', 'unknown'
        )) AS 'int_sales/order_status/accepted_values'
    FROM int_sales
) ON COLUMNS(*)
