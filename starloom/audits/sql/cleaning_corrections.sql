-- uses: raw_lines
SELECT
    date_trunc('month', order_date)::DATE AS order_month,
    count(*) AS line_count,
    count(*) FILTER (ifnull(qty, -1) < 0) AS quantity_zeroed,
    count(*) - count(amount) AS amount_defaulted,
    count(*) FILTER (amount < 0) AS amount_flipped,
    count(*) FILTER (status ILIKE 'cancelled' AND courier_status IS NULL) AS courier_imputed,
    count(*) - count(currency) AS currency_defaulted,
    count(*) - count(ship_city || ship_state || ship_country) AS address_defaulted,
    count(*) FILTER (ship_state LIKE '%/%') AS state_split,
    count(*) - count(promotion_ids) AS promotion_defaulted,
    count(*) - count(fulfilled_by) AS fulfilled_by_defaulted
FROM raw_lines
GROUP BY ALL
