-- uses: cleaned_rows
SELECT
    order_id,
    sku,
    row_number() OVER line AS version,
    order_status,
    courier_status,
    exported_at AS valid_from,
    lead(exported_at) OVER line AS valid_to,
    valid_to IS NULL AS is_current
FROM (
    FROM cleaned_rows
    QUALIFY [order_status, courier_status] IS DISTINCT FROM lag([order_status, courier_status])
        OVER (PARTITION BY order_id, sku ORDER BY exported_at NULLS FIRST, row_id)
)
WINDOW line AS (PARTITION BY order_id, sku ORDER BY exported_at NULLS FIRST, row_id)
