-- uses: cleaned_rows, revised_state_list
SELECT
    ship_state AS old_state,
    ifnull(state_name, typed_state) AS new_state,
    count(*) AS line_count,
    count(DISTINCT (ship_city, ship_postal_code)) AS location_count,
    sum(order_value) AS order_value
FROM cleaned_rows
LEFT JOIN (SELECT DISTINCT ON (state_code) * FROM revised_state_list ORDER BY line_no)
    ON state_code = upper(typed_state)
WHERE batch_no IS NULL AND old_state != new_state
GROUP BY ALL
