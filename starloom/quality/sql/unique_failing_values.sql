-- uses: mart_keys
SELECT model, surrogate_key, count(*) AS row_count, count(DISTINCT fields) AS natural_keys
FROM mart_keys
GROUP BY ALL
HAVING row_count > 1
