-- uses: raw_lines
WITH RECURSIVE listings AS (
    SELECT DISTINCT sku, asin FROM raw_lines WHERE sku IS NOT NULL
), reached AS (
    SELECT sku, sku AS other FROM listings
    UNION
    SELECT b.sku, other
    FROM reached JOIN listings AS a USING (sku) JOIN listings AS b USING (asin)
    WHERE other < b.sku
), members AS (
    SELECT sku, min(other) AS group_sku FROM reached GROUP BY sku
)
SELECT *
FROM members
JOIN (
    SELECT
        group_sku,
        count(DISTINCT sku) AS sku_count,
        count(DISTINCT asin) AS asin_count,
        count(*) AS line_count
    FROM raw_lines JOIN members USING (sku)
    GROUP BY group_sku
) USING (group_sku)
