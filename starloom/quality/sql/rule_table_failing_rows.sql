-- uses: rule_verdicts
SELECT row_index, list(rule_id ORDER BY rule_id) AS rule_ids, count(*) AS rule_count
FROM rule_verdicts
WHERE breaks
GROUP BY row_index
