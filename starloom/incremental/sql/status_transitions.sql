-- uses: order_status_history
SELECT
    from_status,
    to_status,
    count(*) AS moves,
    count(*) / sum(count(*)) OVER (PARTITION BY from_status) AS share,
    avg(seconds) / 3600 AS mean_hours
FROM (
    SELECT
        lag(order_status) OVER line AS from_status,
        order_status AS to_status,
        epoch(valid_from - lag(valid_from) OVER line) AS seconds
    FROM (
        FROM order_status_history
        QUALIFY order_status IS DISTINCT FROM
            lag(order_status) OVER (PARTITION BY order_id, sku ORDER BY version)
    )
    WINDOW line AS (PARTITION BY order_id, sku ORDER BY version)
)
WHERE from_status IS NOT NULL
GROUP BY from_status, to_status
