-- uses: keyed_lines
SELECT DISTINCT
    date_sk,
    order_date,
    year(order_date) AS year,
    quarter(order_date) AS quarter,
    month(order_date) AS month,
    weekofyear(order_date) AS week_of_year,
    day(order_date) AS day,
    dayofweek(order_date) AS day_of_week,
    strftime(order_date, '%A') AS day_name,
    strftime(order_date, '%B') AS month_name,
    (isodow(order_date) <= 5) IS NOT FALSE AS is_weekday,
    'Q' || ifnull(quarter, 4) AS quarter_label
FROM keyed_lines
