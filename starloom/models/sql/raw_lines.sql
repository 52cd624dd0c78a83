SELECT *
FROM sale_report
WHERE row_index IN (SELECT min(row_index) FROM sale_report GROUP BY order_id, sku)
