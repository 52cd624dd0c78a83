-- uses: fact_lines
SELECT COLUMNS('_sk$'), order_id, promotion_id, b2b, currency, order_value, quantity, amount
FROM fact_lines
