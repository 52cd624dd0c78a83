-- uses: keyed_lines
SELECT DISTINCT ON (sku, style, size) product_sk, sku, style, asin, category, size
FROM keyed_lines
ORDER BY row_id
