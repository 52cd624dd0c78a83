SELECT column_name, row_number() OVER () AS position,
    replace(lower(column_type), 'varchar', 'string') AS data_type
FROM (DESCRIBE sale_report)
