-- uses: feed_rows
SELECT
    order_id,
    sku,
    pending_since,
    min(exported_at) FILTER (order_status != 'pending' AND exported_at >= pending_since)
        AS moved_at,
    moved_at IS NULL AS still_pending
FROM (
    SELECT order_id, sku, min(exported_at) AS pending_since
    FROM feed_rows
    WHERE order_status = 'pending'
    GROUP BY ALL
)
JOIN feed_rows USING (order_id, sku)
GROUP BY order_id, sku, pending_since
HAVING ifnull(moved_at, (SELECT max(exported_at) FROM feed_rows))
    > pending_since + INTERVAL 48 HOURS
