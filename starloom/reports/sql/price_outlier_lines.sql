-- uses: priced_lines
SELECT row_id, sku, price, median_price, price / median_price AS price_ratio
FROM priced_lines
JOIN (
    SELECT sku, list_sort(list(price))[(count(*) + 1) // 2] AS median_price
    FROM priced_lines
    GROUP BY sku
    HAVING count(*) >= 5
) USING (sku)
WHERE price NOT BETWEEN median_price / 4 AND median_price * 4
