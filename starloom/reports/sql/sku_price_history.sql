-- uses: priced_lines
WITH months AS (
    SELECT DISTINCT ON (sku, month)
        sku, month, price, sum(count(*)) OVER (PARTITION BY sku, month) AS line_count
    FROM (SELECT *, date_trunc('month', order_date)::DATE AS month FROM priced_lines)
    WHERE month IS NOT NULL
    GROUP BY sku, month, price
    ORDER BY count(*) DESC, price DESC
)
SELECT
    sku,
    min(month) AS first_month,
    max(month) AS last_month,
    price,
    lag(price) OVER (PARTITION BY sku ORDER BY min(month)) AS previous_price,
    sum(line_count)::BIGINT AS line_count
FROM (
    SELECT *, row_number() OVER (PARTITION BY sku ORDER BY month)
        - row_number() OVER (PARTITION BY sku, price ORDER BY month) AS run
    FROM months
)
GROUP BY sku, price, run
