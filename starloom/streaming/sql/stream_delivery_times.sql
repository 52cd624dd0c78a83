-- uses: feed_rows
SELECT
    order_id,
    sku,
    shipped.exported_at AS shipped_at,
    min(delivered.exported_at) AS delivered_at,
    epoch(delivered_at - shipped_at) / 3600 AS transit_hours,
    shipped.ship_service_level AS service_level
FROM (
    SELECT DISTINCT ON (order_id, sku) *
    FROM feed_rows
    WHERE order_status = 'shipped'
    ORDER BY exported_at, row_id
) AS shipped
JOIN feed_rows AS delivered USING (order_id, sku)
WHERE delivered.order_status = 'delivered'
    AND delivered.exported_at BETWEEN shipped_at AND shipped_at + INTERVAL 14 DAYS
GROUP BY order_id, sku, shipped_at, service_level
