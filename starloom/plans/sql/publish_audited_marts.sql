-- uses: build_star_schema, run_test_suite
SELECT
    model,
    row_count AS built_rows,
    failed_tests,
    if(model = 'fact_sales', bool_and(passed) OVER (), passed) AS published,
    if(published, row_count, 0) AS visible_rows
FROM build_star_schema JOIN run_test_suite USING (model)
WHERE materialization = 'table'
