-- uses: test_results
SELECT * FROM test_results WHERE model = 'fact_sales'
