-- The fields of each export line that is not skipped; null unless it is a record of 24.
SELECT
    file_name,
    line_text,
    CASE WHEN regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^,"]*),){24}') THEN [
        nullif(if(field[1] = '"', replace(field[2:-2], '""', '"'), field), '')
        FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,"]*),', 1)
    ] END AS f
FROM report_csv
WHERE line_text != '' AND NOT starts_with(line_text, 'index,')
