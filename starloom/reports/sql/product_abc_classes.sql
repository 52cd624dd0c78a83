-- uses: sold_lines
SELECT
    *,
    row_number() OVER ranking AS rank,
    sum(units) OVER ranking / sum(units) OVER () AS cumulative_share,
    CASE
        WHEN (sum(units) OVER ranking - units) * 5 < sum(units) OVER () * 4 THEN 'A'
        WHEN (sum(units) OVER ranking - units) * 20 < sum(units) OVER () * 19 THEN 'B'
        ELSE 'C'
    END AS abc_class
FROM (SELECT sku, sum(quantity)::BIGINT AS units FROM sold_lines GROUP BY sku)
WHERE sku IS NOT NULL AND units > 0
WINDOW ranking AS (ORDER BY units DESC, sku)
