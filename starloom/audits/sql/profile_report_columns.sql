-- uses: report_cells
SELECT
    column_name,
    position,
    data_type,
    count(row_index) AS row_count,
    count(row_index) - count(value) AS null_count,
    count(DISTINCT if(data_type = 'double' AND value = '-0.0', '0.0', value)) AS distinct_count,
    if(data_type = 'string', max(length(value)), NULL) AS max_length,
    if(data_type = 'string', count(*) FILTER (value != trim(value, ' ')), NULL) AS padded_count
FROM report_columns LEFT JOIN report_cells USING (column_name, position, data_type)
GROUP BY column_name, position, data_type
