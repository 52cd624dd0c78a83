-- uses: valid_rules, report_cells
-- Whether each row in the scope of a valid rule breaks it.
SELECT rule_id, test_name, cell.row_index, cell.value, try_cast(cell.value AS DOUBLE) AS number,
    CASE test_name
        WHEN 'not_null' THEN cell.value IS NULL
        WHEN 'unique' THEN count(cell.value) OVER (PARTITION BY rule_id, cell.value) > 1
        WHEN 'accepted_values' THEN NOT list_contains(accepted, cell.value)
        ELSE NOT CASE comparison
            WHEN '<' THEN number < bound WHEN '<=' THEN number <= bound
            WHEN '>' THEN number > bound WHEN '>=' THEN number >= bound
            WHEN '=' THEN number = bound ELSE number <> bound
        END
    END AS breaks
FROM valid_rules
JOIN report_cells AS cell ON cell.column_name = target_column
JOIN report_cells AS scope
    ON scope.row_index = cell.row_index AND scope.column_name = ifnull(scope_column, 'row_index')
WHERE scope.value IS NOT NULL
