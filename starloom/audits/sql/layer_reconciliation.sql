-- uses: int_sales, fact_lines
SELECT
    date_trunc('month', order_date)::DATE AS order_month,
    count(*) FILTER (layer = 'raw') AS raw_rows,
    sum(if(layer = 'raw', units, 0))::BIGINT AS raw_units,
    count(*) FILTER (layer = 'clean') AS clean_rows,
    sum(if(layer = 'clean', units, 0))::BIGINT AS clean_units,
    sum(if(layer = 'clean', value, 0)) AS clean_value,
    count(*) FILTER (layer = 'fact') AS fact_rows,
    sum(if(layer = 'fact', units, 0))::BIGINT AS fact_units,
    sum(if(layer = 'fact', value, 0)) AS fact_value,
    raw_rows - clean_rows AS dropped_rows,
    fact_rows - clean_rows AS multiplied_rows
FROM (
    SELECT 'raw' AS layer, order_date, ifnull(qty, 0) AS units, amount AS value FROM sale_report
    UNION ALL SELECT 'clean', order_date, quantity, order_value FROM int_sales
    UNION ALL SELECT 'fact', order_date, quantity, order_value FROM fact_lines
)
GROUP BY order_month
