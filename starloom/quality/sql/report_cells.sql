-- uses: report_columns
-- The report with one row for each value, as text and with its column's type.
SELECT row_index, column_name, value, position, data_type
FROM (SELECT row_index, COLUMNS(*)::TEXT AS 'cell \0' FROM sale_report)
    UNPIVOT INCLUDE NULLS (value FOR cell IN (COLUMNS('^cell ')))
JOIN report_columns ON cell = 'cell ' || column_name
