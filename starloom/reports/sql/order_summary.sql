-- uses: int_sales
SELECT
    order_id,
    min(order_date) AS order_date,
    count(*) AS line_count,
    count(DISTINCT style) AS style_count,
    sum(quantity)::BIGINT AS units,
    sum(order_value) AS gross_value,
    sum(if(is_cancelled, 0, order_value)) AS net_value,
    CASE count(*) FILTER (is_cancelled) WHEN 0 THEN 'none' WHEN count(*) THEN 'full'
        ELSE 'partial' END AS cancellation,
    bool_or(b2b IS TRUE) AS b2b,
    count(DISTINCT int_sales.order_date) > 1 OR count(DISTINCT ship_postal_code) > 1
        AS lines_disagree
FROM int_sales
WHERE order_id IS NOT NULL
GROUP BY order_id
