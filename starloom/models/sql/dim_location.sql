-- uses: keyed_lines
SELECT DISTINCT ON (ship_city, ship_state, ship_postal_code)
    location_sk, ship_city, ship_state, ship_postal_code, ship_country
FROM keyed_lines
ORDER BY row_id
