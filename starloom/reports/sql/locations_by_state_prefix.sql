-- uses: dim_location
SELECT * FROM dim_location WHERE starts_with(ship_state, 'Raj')
