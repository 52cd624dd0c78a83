-- uses: test_results
SELECT
    model,
    count(*) AS tests,
    count(*) FILTER (NOT test_results.passed) AS failed_tests,
    sum(failures)::BIGINT AS failures,
    bool_and(passed) AS passed,
    (SELECT bool_and(passed) FROM test_results) AS suite_passed
FROM test_results
GROUP BY model
