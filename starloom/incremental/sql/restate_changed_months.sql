-- uses: int_sales, newest_feed_rows, current_lines
WITH touched AS (
    SELECT [date_trunc('month', order_date)] AS month
    FROM (FROM int_sales UNION ALL BY NAME FROM newest_feed_rows)
    QUALIFY count(batch_no) OVER (PARTITION BY order_id, sku) > 0
)
SELECT
    order_date,
    count(*) AS line_count,
    sum(if(is_cancelled, 0, quantity))::BIGINT AS units,
    sum(if(is_cancelled, 0, order_value)) AS order_value,
    EXISTS (FROM touched WHERE month IS NOT DISTINCT FROM [date_trunc('month', order_date)])
        AS restated
FROM current_lines
GROUP BY order_date
