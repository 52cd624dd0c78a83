SELECT
    batch_no,
    count(DISTINCT row_index) AS row_count,
    count(*) - row_count AS repeated_rows,
    count(DISTINCT row_index) FILTER (row_index IN (SELECT row_index FROM sale_report))
        AS resent_rows,
    count(DISTINCT row_index) FILTER (row_index < end_before) AS late_rows,
    min(exported_at) AS first_exported_at,
    max(exported_at) AS last_exported_at
FROM report_feed
JOIN (
    SELECT batch_no, max(max(row_index)) OVER earlier AS end_before
    FROM report_feed
    GROUP BY batch_no
    WINDOW earlier AS (ORDER BY batch_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
) USING (batch_no)
GROUP BY batch_no
