-- uses: test_results
SELECT * FROM test_results WHERE starts_with(model, 'dim_')
