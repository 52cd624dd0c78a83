-- uses: stg_sales, int_sales, dim_date, dim_product, dim_location, dim_channel, fact_sales
SELECT
    'stg_sales' AS model,
    'view' AS materialization,
    count(*) AS row_count,
    count(DISTINCT "index") AS distinct_keys
FROM stg_sales
UNION ALL SELECT 'int_sales', 'view', count(*), count(DISTINCT #1) FROM int_sales
UNION ALL SELECT 'dim_date', 'table', count(*), count(DISTINCT #1) FROM dim_date
UNION ALL SELECT 'dim_product', 'table', count(*), count(DISTINCT #1) FROM dim_product
UNION ALL SELECT 'dim_location', 'table', count(*), count(DISTINCT #1) FROM dim_location
UNION ALL SELECT 'dim_channel', 'table', count(*), count(DISTINCT #1) FROM dim_channel
UNION ALL SELECT 'dim_order_status', 'table', count(*), count(DISTINCT #1) FROM dim_order_status
UNION ALL SELECT 'fact_sales', 'table', count(*), count(DISTINCT #1) FROM fact_sales
