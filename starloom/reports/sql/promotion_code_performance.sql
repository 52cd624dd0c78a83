-- uses: int_sales
SELECT
    promotion_code,
    count(*) AS line_count,
    count(DISTINCT order_id) AS order_count,
    count(*) FILTER (code_count = 1) AS sole_code_lines,
    sum(if(is_cancelled, 0, order_value)) AS net_value,
    avg(is_cancelled::INT) AS cancel_rate
FROM (
    SELECT row_id, trim(piece, ' ') AS promotion_code,
        count(*) OVER (PARTITION BY row_id) AS code_count
    FROM (
        SELECT row_index AS row_id, unnest(string_split(promotion_ids, ',')) AS piece FROM raw_lines
    )
    WHERE promotion_code != ''
    GROUP BY row_id, promotion_code
)
JOIN int_sales USING (row_id)
GROUP BY promotion_code
