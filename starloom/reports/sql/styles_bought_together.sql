-- uses: sold_lines
WITH baskets AS (
    SELECT order_id, style, count(*) OVER (PARTITION BY style) AS orders
    FROM (SELECT DISTINCT order_id, style FROM sold_lines WHERE order_id || style IS NOT NULL)
)
SELECT
    a.style AS style_a,
    b.style AS style_b,
    count(*) AS pair_orders,
    a.orders AS orders_a,
    b.orders AS orders_b,
    pair_orders / orders_a AS confidence_a_to_b,
    pair_orders * (SELECT count(DISTINCT order_id) FROM baskets) / (orders_a * orders_b) AS lift
FROM baskets AS a JOIN baskets AS b ON a.order_id = b.order_id AND a.style < b.style
GROUP BY style_a, style_b, orders_a, orders_b
HAVING pair_orders >= 3
