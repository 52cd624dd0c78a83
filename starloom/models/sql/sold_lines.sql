-- uses: int_sales
SELECT * FROM int_sales WHERE NOT is_cancelled
