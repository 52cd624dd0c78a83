-- uses: export_fields
SELECT
    file_name,
    line_text,
    try_cast(regexp_extract(f[1], '^-?\d+$') AS BIGINT) AS row_index,
    f[2] AS order_id,
    try_strptime(regexp_extract(f[3], '^\d\d-\d\d-\d\d$'), '%m-%d-%y')::DATE AS order_date,
    f[4] AS status,
    f[5] AS fulfilment,
    f[6] AS sales_channel,
    f[7] AS ship_service_level,
    f[8] AS style,
    f[9] AS sku,
    f[10] AS category,
    f[11] AS size,
    f[12] AS asin,
    f[13] AS courier_status,
    try_cast(regexp_extract(f[14], '^-?\d+$') AS BIGINT) AS qty,
    f[15] AS currency,
    try_cast(regexp_extract(f[16], '^-?(\d+\.?\d*|\.\d+)$') AS DOUBLE) AS amount,
    f[17] AS ship_city,
    f[18] AS ship_state,
    try_cast(regexp_extract(f[19], '^-?(\d+\.?\d*|\.\d+)$') AS DOUBLE) AS ship_postal_code,
    f[20] AS ship_country,
    f[21] AS promotion_ids,
    MAP {'true': true, 'false': false}[lower(f[22])] AS b2b,
    f[23] AS fulfilled_by,
    f[24] AS unnamed_22,
    CASE
        WHEN f IS NULL THEN 'shape'
        WHEN row_index IS NULL THEN 'row_index'
        WHEN order_date IS NULL AND f[3] IS NOT NULL THEN 'order_date'
        WHEN qty IS NULL AND f[14] IS NOT NULL THEN 'qty'
        WHEN amount IS NULL AND f[16] IS NOT NULL THEN 'amount'
        WHEN ship_postal_code IS NULL AND f[19] IS NOT NULL THEN 'ship_postal_code'
        WHEN b2b IS NULL AND f[22] IS NOT NULL THEN 'b2b'
    END AS reason
FROM export_fields
