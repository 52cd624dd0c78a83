-- uses: source_and_staging_failures, int_sales_failures, dimension_failures, fact_sales_failures
SELECT
    split_part(name, '/', 1) AS model,
    split_part(name, '/', 2) AS column_name,
    split_part(name, '/', 3) AS test_name,
    value AS failures,
    value = 0 AS passed
FROM (
    FROM source_and_staging_failures
    UNION ALL FROM int_sales_failures
    UNION ALL FROM dimension_failures
    UNION ALL FROM fact_sales_failures
)
