-- uses: cleaned_rows
SELECT as_of_date, order_status, count(*) AS line_count, sum(quantity)::BIGINT AS units
FROM (
    SELECT DISTINCT ON (as_of_date, order_id, sku) as_of_date, order_status, quantity
    FROM (SELECT DISTINCT exported_at::DATE AS as_of_date FROM report_feed)
    JOIN cleaned_rows ON ifnull(exported_at::DATE, DATE '-infinity') <= as_of_date
    ORDER BY exported_at DESC NULLS LAST, row_id DESC
)
GROUP BY ALL
