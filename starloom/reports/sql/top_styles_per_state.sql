-- uses: sold_lines
SELECT
    ship_state,
    row_number() OVER (PARTITION BY ship_state ORDER BY sum(quantity) DESC, style) AS rank,
    style,
    sum(quantity)::BIGINT AS units,
    sum(order_value) AS order_value
FROM sold_lines
WHERE style IS NOT NULL
GROUP BY ship_state, style
HAVING units > 0
QUALIFY rank <= 5
