-- uses: dim_product
SELECT
    * EXCLUDE built_with,
    CASE WHEN built_with IS NULL THEN 'inserted'
        WHEN built_with IS DISTINCT FROM [asin, category] THEN 'updated'
        ELSE 'unchanged' END AS change
FROM (
    SELECT
        product_sk,
        sku,
        style,
        first(asin ORDER BY asin IS NULL, row_id DESC NULLS LAST) AS asin,
        first(category ORDER BY category IS NULL, row_id DESC NULLS LAST) AS category,
        size,
        max(built_with) AS built_with
    FROM (
        SELECT *, [asin, category] AS built_with FROM dim_product
        UNION ALL BY NAME FROM keyed_rows WHERE batch_no IS NOT NULL
    )
    GROUP BY product_sk, sku, style, size
)
