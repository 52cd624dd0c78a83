-- uses: int_sales, fact_sales, dim_channel
SELECT *, count(*) AS row_count
FROM (
    SELECT 'sale_report' AS model, 'currency' AS column_name, currency AS bad_value
    FROM sale_report WHERE currency != 'INR'
    UNION ALL SELECT 'sale_report', 'ship_country', ship_country
    FROM sale_report WHERE ship_country != 'IN'
    UNION ALL SELECT 'int_sales', 'currency', currency FROM int_sales WHERE currency != 'INR'
    UNION ALL SELECT 'fact_sales', 'currency', currency FROM fact_sales WHERE currency != 'INR'
    UNION ALL SELECT 'dim_channel', 'ship_service_level', ship_service_level
    FROM dim_channel WHERE ship_service_level NOT IN ('standard', 'expedited')
)
GROUP BY ALL
