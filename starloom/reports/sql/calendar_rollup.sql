-- uses: sold_lines, dim_date
SELECT
    CASE WHEN year IS NULL THEN 'total' WHEN quarter IS NULL THEN 'year'
        WHEN month IS NULL THEN 'quarter' ELSE 'month' END AS level,
    year,
    quarter,
    month,
    count(*) AS line_count,
    count(DISTINCT order_id) AS order_count,
    sum(quantity)::BIGINT AS units,
    sum(order_value) AS order_value,
    sum(if(is_weekday, 0, sold_lines.order_value)) AS weekend_value
FROM sold_lines JOIN dim_date USING (order_date)
GROUP BY ROLLUP (year, quarter, month)
HAVING line_count > 0
