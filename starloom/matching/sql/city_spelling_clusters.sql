-- uses: raw_lines
WITH RECURSIVE uses AS (
    SELECT lower(ship_city) AS spelling, ship_postal_code, count(*) AS lines
    FROM raw_lines
    WHERE ship_city IS NOT NULL
    GROUP BY ALL
), patterns AS (
    -- Spellings are one edit apart if they agree around one replaced or inserted letter.
    SELECT spelling, ship_postal_code, spelling[:place] AS head, spelling[place + skip + 1:] AS tail
    FROM (
        SELECT *, unnest([0, 1]) AS skip
        FROM (SELECT *, unnest(range(length(spelling) + 1)) AS place FROM uses)
    )
    WHERE place + skip <= length(spelling)
), links AS (
    SELECT DISTINCT a.spelling, b.spelling AS neighbour
    FROM patterns AS a JOIN patterns AS b USING (ship_postal_code, head, tail)
), reached AS (
    SELECT spelling, spelling AS other FROM uses
    UNION
    SELECT neighbour, other FROM reached JOIN links USING (spelling) WHERE other < neighbour
)
SELECT
    spelling,
    first_value(spelling) OVER (PARTITION BY cluster ORDER BY line_count DESC, spelling)
        AS canonical_city,
    count(*) OVER (PARTITION BY cluster) AS cluster_size,
    line_count
FROM (SELECT spelling, min(other) AS cluster FROM reached GROUP BY spelling)
JOIN (SELECT spelling, sum(lines)::BIGINT AS line_count FROM uses GROUP BY spelling)
    USING (spelling)
