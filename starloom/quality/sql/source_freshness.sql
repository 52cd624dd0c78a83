SELECT
    *,
    as_of - newest_date AS age_days,
    CASE WHEN age_days IS NULL OR age_days > 30 THEN 'error' WHEN age_days > 7 THEN 'warn'
        ELSE 'pass' END AS status
FROM (
    SELECT
        unnest(['2025-04-07', '2025-04-08', '2025-04-30', '2025-05-01']::DATE[]) AS as_of,
        max(order_date) AS newest_date
    FROM sale_report
)
