-- uses: feed_rows
SELECT DISTINCT ON (order_id, sku) * FROM feed_rows ORDER BY row_id DESC
