SELECT
    time_bucket(INTERVAL 6 HOURS, exported_at) AS window_start,
    count(*) AS row_count,
    count(*) - count(order_id) AS null_order_id,
    count(*) - count(order_date) AS null_order_date,
    count(*) - count(sku) AS null_sku,
    count(nullif(currency, 'INR')) AS bad_currency,
    count(nullif(ship_country, 'IN')) AS bad_country,
    count(*) FILTER (
        order_id || order_date || sku IS NULL OR currency != 'INR' OR ship_country != 'IN'
    ) AS failing_rows,
    count(*) FILTER (exported_at::DATE - order_date > 7) AS older_than_7_days,
    count(*) FILTER (exported_at::DATE - order_date > 30) AS older_than_30_days
FROM (SELECT DISTINCT * FROM report_feed)
GROUP BY ALL
