-- uses: sold_lines
SELECT
    *,
    sum(order_value) OVER (ORDER BY order_date RANGE INTERVAL 6 DAYS PRECEDING) AS value_7_days,
    sum(order_value) OVER (PARTITION BY date_trunc('month', order_date) ORDER BY order_date)
        AS value_month_to_date,
    sum(order_value) OVER (
        ORDER BY order_date
        RANGE BETWEEN INTERVAL 364 DAYS PRECEDING AND INTERVAL 364 DAYS PRECEDING
    ) AS value_year_before
FROM (
    SELECT order_date, count(*) AS line_count, sum(order_value) AS order_value
    FROM sold_lines
    WHERE order_date IS NOT NULL
    GROUP BY ALL
)
