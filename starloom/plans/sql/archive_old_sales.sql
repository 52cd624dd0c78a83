-- uses: fact_lines, mart_keys
WITH dated AS (SELECT *, ifnull(order_date < DATE '2024-04-01', false) AS is_old FROM fact_lines),
uses AS (
    SELECT model, surrogate_key, bool_or(is_old) AS by_old, bool_or(NOT is_old) AS by_live
    FROM (
        UNPIVOT (
            SELECT is_old, COLUMNS('^(date|product|location|channel|order_status)_sk$') AS 'dim_\1'
            FROM dated
        ) ON COLUMNS('^dim_') INTO NAME model VALUE surrogate_key
    )
    GROUP BY ALL
)
SELECT
    model,
    count(surrogate_key) AS rows_before,
    count(surrogate_key) FILTER (by_live IS NOT false) AS live_rows,
    count(surrogate_key) FILTER (by_old) AS archived_rows,
    NULL::DOUBLE AS live_value,
    NULL::DOUBLE AS archived_value
FROM (SELECT 'dim_' || unnest(['date', 'product', 'location', 'channel', 'order_status']) AS model)
LEFT JOIN mart_keys USING (model)
LEFT JOIN uses USING (model, surrogate_key)
GROUP BY model
UNION ALL
SELECT
    'fact_sales',
    count(*),
    count(*) FILTER (NOT is_old),
    count(*) FILTER (is_old),
    ifnull(sum(order_value) FILTER (NOT is_old), 0),
    ifnull(sum(order_value) FILTER (is_old), 0)
FROM dated
