-- uses: cleaned_rows
SELECT DISTINCT ON (order_id, sku)
    * EXCLUDE (typed_state, exported_at) RENAME (batch_no AS added_in_batch)
FROM cleaned_rows
ORDER BY batch_no NULLS FIRST, row_id
