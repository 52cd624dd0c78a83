-- uses: linked_rows
SELECT
    date_trunc('month', order_date)::DATE AS order_month,
    foreign_key,
    count(*) - count(key) AS gap_lines,
    sum(order_value) FILTER (key IS NULL) AS gap_value,
    gap_lines / count(*) AS gap_share
FROM (FROM linked_rows WHERE batch_no IS NULL)
    UNPIVOT INCLUDE NULLS (key FOR foreign_key IN (date_sk, product_sk, location_sk, channel_sk))
GROUP BY order_month, foreign_key
HAVING gap_lines > 0
