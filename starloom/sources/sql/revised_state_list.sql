SELECT line_no, f[1] AS state_code, f[2] AS state_name
FROM (
    SELECT line_no, [
        nullif(if(field[1] = '"', replace(field[2:-2], '""', '"'), field), '')
        FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,"]*),', 1)
    ] AS f
    FROM state_mapping_csv
    WHERE line_text != 'state_code,state_name'
        AND regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^,"]*),){2}')
)
