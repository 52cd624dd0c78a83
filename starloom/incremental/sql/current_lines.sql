-- uses: linked_rows
SELECT DISTINCT ON (order_id, sku) * FROM linked_rows ORDER BY batch_no IS NULL, row_id DESC
