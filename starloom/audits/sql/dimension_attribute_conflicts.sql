-- uses: keyed_lines
SELECT
    attribute,
    min(row_id) AS first_row_id,
    kept_value,
    count(DISTINCT [value]) AS distinct_values,
    count(*) AS line_count,
    count(*) FILTER (value IS DISTINCT FROM kept_value) AS overridden_lines
FROM (
    SELECT *, first_value(value) OVER (PARTITION BY attribute, member ORDER BY row_id) AS kept_value
    FROM (
        SELECT
            row_id,
            unnest(['asin', 'category', 'ship_country', 'fulfilled_by']) AS attribute,
            unnest([product_fields, product_fields, location_fields, channel_fields]) AS member,
            unnest([asin, category, ship_country, fulfilled_by]) AS value
        FROM keyed_lines
    )
)
GROUP BY attribute, member, kept_value
HAVING distinct_values > 1
