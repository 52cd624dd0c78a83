-- uses: int_sales
WITH lines AS (
    SELECT row_id, ship_postal_code, lower(ship_state) AS given_state FROM int_sales
), shares AS (
    SELECT
        ship_postal_code,
        given_state AS usual_state,
        sum(count(*)) OVER (PARTITION BY ship_postal_code) AS votes,
        count(*) / votes AS vote_share
    FROM lines
    WHERE given_state NOT IN ('unknown', '')
    GROUP BY ship_postal_code, given_state
)
SELECT lines.*, usual_state, vote_share
FROM lines JOIN shares USING (ship_postal_code)
WHERE votes >= 3 AND vote_share > 0.5 AND given_state != usual_state
