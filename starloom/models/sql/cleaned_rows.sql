-- uses: raw_lines
-- The report's lines and the feed's distinct rows, cleaned. Only the feed's have a batch_no.
SELECT
    row_index AS row_id,
    order_id,
    order_date,
    coalesce(
        MAP {
            'shipped - delivered to buyer': 'delivered',
            'shipped - rejected by buyer': 'returned',
            'shipped - returned to seller': 'returned',
            'shipped - returning to seller': 'returned',
            'shipped - lost in transit': 'exception',
            'shipped - damaged': 'exception',
            'cancelled': 'cancelled'
        }[lower(status)],
        nullif(regexp_extract(lower(status), '^(pending|shipped)'), ''),
        'unknown'
    ) AS order_status,
    lower(COLUMNS(['fulfilment', 'sales_channel', 'ship_service_level'])),
    style,
    sku,
    lower(category) AS category,
    size,
    asin,
    coalesce(lower(courier_status), if(order_status = 'cancelled', 'cancelled', NULL))
        AS courier_status,
    greatest(qty, 0) AS quantity,
    ifnull(currency, 'INR') AS currency,
    ifnull(abs(amount), 0) AS amount,
    ifnull(lower(ship_city), 'unknown') AS ship_city,
    ifnull(
        (
            SELECT arg_min_null(state_name, line_no)
            FROM state_mapping
            WHERE state_code = upper(typed_state)
        ),
        typed_state
    ) AS ship_state,
    ship_postal_code,
    ifnull(lower(ship_country), 'unknown') AS ship_country,
    ifnull(promotion_ids, 'unknown') AS promotion_id,
    b2b,
    ifnull(fulfilled_by, 'unknown') AS fulfilled_by,
    quantity * ifnull(abs(raw.amount), 0) AS order_value,
    order_status = 'cancelled' AS is_cancelled,
    typed_state,
    batch_no,
    exported_at
FROM (
    SELECT *, ifnull(string_split(lower(ship_state), '/')[1], 'unknown') AS typed_state
    FROM (FROM raw_lines UNION BY NAME FROM report_feed)
) AS raw
