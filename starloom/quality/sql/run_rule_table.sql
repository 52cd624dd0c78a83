-- uses: rule_verdicts
SELECT rule_id, checked_rows, failures,
    CASE WHEN failures IS NULL THEN 'invalid' WHEN failures = 0 THEN 'pass' ELSE 'fail' END
        AS status
FROM quality_rules
LEFT JOIN (
    SELECT
        rule_id,
        count(row_index) AS checked_rows,
        count(DISTINCT if(test_name IN ('unique', 'accepted_values'), value, row_index::TEXT))
            FILTER (breaks) AS failures
    FROM valid_rules LEFT JOIN rule_verdicts USING (rule_id, test_name)
    GROUP BY rule_id
) USING (rule_id)
