-- uses: keyed_rows
SELECT
    location_sk,
    ship_city,
    ship_state,
    ship_postal_code,
    first(ship_country ORDER BY batch_no IS NOT NULL, row_id) AS ship_country,
    first(exported_at ORDER BY exported_at NULLS FIRST) AS first_exported_at
FROM keyed_rows
GROUP BY ALL
