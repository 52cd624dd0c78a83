-- uses: int_sales
WITH cells AS (
    SELECT row_id, column_name, value, if(column_name IN ('style', 'size'), sku, order_id) AS peers
    FROM (SELECT row_id, COLUMNS(* EXCLUDE row_id)::TEXT FROM int_sales)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (
            order_date, ship_postal_code, sales_channel, fulfilment, ship_service_level, style, size
        ))
),
shares AS (
    SELECT
        peers,
        column_name,
        value AS suggested_value,
        count(*) / sum(count(*)) OVER (PARTITION BY peers, column_name) AS vote_share
    FROM cells
    WHERE value IS NOT NULL
    GROUP BY peers, column_name, value
)
SELECT row_id, column_name, suggested_value, vote_share
FROM cells JOIN shares USING (peers, column_name)
WHERE value IS NULL AND vote_share > 0.5
