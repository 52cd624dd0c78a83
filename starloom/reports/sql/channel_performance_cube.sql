-- uses: int_sales
SELECT
    grouping(sales_channel, fulfilment, ship_service_level, b2b) AS grouping_mask,
    sales_channel,
    fulfilment,
    ship_service_level,
    b2b,
    count(*) AS line_count,
    count(DISTINCT order_id) AS order_count,
    sum(if(is_cancelled, 0, order_value)) AS net_value,
    avg(is_cancelled::INT) AS cancel_rate
FROM int_sales
GROUP BY CUBE (sales_channel, fulfilment, ship_service_level, b2b)
HAVING line_count > 0
