-- uses: sold_lines
SELECT
    *,
    order_value / nullif(
        sum(order_value) OVER (PARTITION BY level, if(level = 'city', ship_state, NULL)), 0
    ) AS parent_share
FROM (
    SELECT
        if(ship_city IS NULL, 'state', 'city') AS level,
        ship_state,
        ship_city,
        count(DISTINCT order_id) AS order_count,
        sum(quantity)::BIGINT AS units,
        sum(order_value) AS order_value
    FROM sold_lines
    GROUP BY ship_state, ROLLUP (ship_city)
)
