-- uses: int_sales
WITH lines AS (
    SELECT *, CASE
        WHEN order_status = 'returned' THEN 1
        WHEN order_status IN ('shipped', 'delivered', 'exception') THEN 0
    END AS came_back
    FROM int_sales
)
SELECT
    style,
    count(*) AS line_count,
    count(*) FILTER (is_cancelled) AS cancelled_lines,
    count(*) FILTER (order_status = 'delivered') AS delivered_lines,
    count(*) FILTER (order_status = 'returned') AS returned_lines,
    count(*) FILTER (order_status = 'exception') AS exception_lines,
    cancelled_lines / line_count AS cancel_rate,
    avg(came_back) AS return_rate,
    return_rate / (SELECT nullif(avg(came_back), 0) FROM lines) AS return_index
FROM lines
GROUP BY style
