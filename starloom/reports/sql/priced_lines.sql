-- uses: int_sales
SELECT row_id, sku, order_date, amount AS price
FROM int_sales
WHERE sku IS NOT NULL AND amount > 0 AND isfinite(amount)
