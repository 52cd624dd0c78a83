-- Distances are in letters, but levenshtein counts bytes: each letter is first given one byte.
WITH names AS (
    SELECT DISTINCT trim(lower(state_name), ' ') AS name FROM state_mapping WHERE name IS NOT NULL
), unresolved AS (
    SELECT string_split(lower(ship_state), '/')[1] AS spelling, count(*) AS row_count
    FROM sale_report
    WHERE ship_state IS NOT NULL
        AND spelling NOT IN (FROM names)
        AND upper(spelling) NOT IN (SELECT state_code FROM state_mapping WHERE state_code NOT NULL)
    GROUP BY ALL
), distances AS (
    SELECT spelling, name, levenshtein(
        translate(spelling, letters, bytes), translate(name, letters, bytes)
    ) AS distance
    FROM (
        SELECT *,
            array_to_string(list_distinct(string_split(name || spelling, '')), '') AS letters,
            array_to_string([chr(code::INT) FOR code IN range(1, 128)], '') AS bytes
        FROM unresolved JOIN names ON abs(length(spelling) - length(name)) <= 2
    )
)
SELECT DISTINCT ON (spelling) spelling, row_count, name AS suggested_name, distance
FROM unresolved LEFT JOIN (FROM distances WHERE distance <= 2) USING (spelling)
ORDER BY distance, name
