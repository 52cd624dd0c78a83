-- uses: test_results
SELECT * FROM test_results WHERE model IN ('sale_report', 'stg_sales')
