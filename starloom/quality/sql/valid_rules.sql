-- uses: report_columns
SELECT quality_rules.*
FROM quality_rules JOIN report_columns ON column_name = target_column
WHERE (scope_column IS NULL OR scope_column IN (SELECT column_name FROM report_columns))
    AND CASE test_name
        WHEN 'accepted_values' THEN data_type = 'string' AND accepted IS NOT NULL
        WHEN 'expression' THEN data_type IN ('bigint', 'double') AND bound IS NOT NULL
            AND comparison IN ('<', '<=', '>', '>=', '=', '<>')
        ELSE test_name IN ('not_null', 'unique')
    END
