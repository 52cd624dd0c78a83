-- uses: newest_feed_rows
SELECT
    order_date,
    sales_channel,
    count(*) AS line_count,
    count(*) FILTER (is_cancelled) AS cancelled_lines,
    sum(if(is_cancelled, 0, quantity))::BIGINT AS units,
    sum(if(is_cancelled, 0, order_value)) AS net_value
FROM newest_feed_rows
GROUP BY ALL
