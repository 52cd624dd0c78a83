SELECT
    raw_state,
    cleaned_state,
    ifnull(arg_min_null(state_name, line_no), cleaned_state) AS resolved_state,
    count(line_no) AS candidates,
    count(DISTINCT state_name) > 1 AS is_ambiguous,
    row_count
FROM (
    SELECT
        ship_state AS raw_state,
        ifnull(string_split(lower(ship_state), '/')[1], 'unknown') AS cleaned_state,
        count(*) AS row_count
    FROM sale_report
    GROUP BY ALL
)
LEFT JOIN state_mapping ON state_code = upper(cleaned_state)
GROUP BY raw_state, cleaned_state, row_count
