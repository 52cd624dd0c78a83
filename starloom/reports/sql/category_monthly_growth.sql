-- uses: sold_lines, dim_product
WITH months AS (
    SELECT
        date_trunc('month', order_date)::DATE AS order_month,
        dim_product.category,
        sum(quantity)::BIGINT AS units,
        sum(order_value) AS order_value
    FROM sold_lines LEFT JOIN dim_product USING (sku, style, size)
    WHERE order_date IS NOT NULL
    GROUP BY ALL
)
SELECT
    this.*,
    this.order_value / nullif(sum(this.order_value) OVER (PARTITION BY this.order_month), 0)
        AS month_share,
    this.order_value / nullif(earlier.order_value, 0) AS growth_ratio
FROM months AS this
LEFT JOIN months AS earlier
    ON earlier.category IS NOT DISTINCT FROM this.category
    AND earlier.order_month + INTERVAL 1 MONTH = this.order_month
