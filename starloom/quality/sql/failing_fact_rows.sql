-- uses: fact_verdicts
SELECT
    fact_sales_sk, order_id, order_status_sk,
    list_sort(list(replace(name, '/', ' '))) AS failed_tests
FROM (UNPIVOT fact_verdicts ON COLUMNS('/'))
WHERE value
GROUP BY ALL
