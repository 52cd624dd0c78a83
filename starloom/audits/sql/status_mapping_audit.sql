SELECT
    status AS raw_status,
    CASE
        WHEN status ILIKE 'shipped - delivered to buyer' THEN 'delivered'
        WHEN lower(status) SIMILAR TO 'shipped - (rejected by buyer|return(ed|ing) to seller)'
            THEN 'returned'
        WHEN lower(status) SIMILAR TO 'shipped - (lost in transit|damaged)' THEN 'exception'
        ELSE ifnull(
            nullif(regexp_extract(lower(status), '^(pending|shipped|cancelled$)'), ''), 'unknown'
        )
    END AS order_status,
    count(*) AS row_count,
    min(order_date) AS first_date,
    max(order_date) AS last_date
FROM sale_report
GROUP BY status
