-- uses: raw_lines
WITH counted AS (
    SELECT order_date, count(*) AS lines FROM raw_lines WHERE year(order_date) >= 2000 GROUP BY ALL
), calendar AS (
    SELECT unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY))::DATE
        AS order_date
    FROM counted
)
SELECT
    order_date,
    ifnull(lines, 0) AS line_count,
    sum(line_count) OVER before / 28 AS baseline,
    CASE WHEN line_count < baseline / 2 THEN 'low' WHEN line_count > baseline * 2 THEN 'high' END
        AS alert
FROM calendar LEFT JOIN counted USING (order_date)
WINDOW before AS (ORDER BY order_date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER before = 28 AND baseline >= 1 AND alert IS NOT NULL
