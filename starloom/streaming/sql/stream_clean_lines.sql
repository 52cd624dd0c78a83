-- uses: feed_rows
SELECT DISTINCT ON (order_id, sku) * EXCLUDE (typed_state, batch_no, exported_at)
FROM feed_rows
ORDER BY row_id
