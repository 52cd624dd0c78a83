-- uses: unique_failing_values
UNPIVOT (
    SELECT
        count(*) - count(COLUMNS('^(date_sk|order_date|year|month|day)$'))
            AS 'dim_date/\1/not_null',
        count(order_date) - count(DISTINCT order_date) AS 'dim_date/order_date/unique',
        count(*) FILTER (year < 2000) AS 'dim_date/year/>= 2000',
        count(*) FILTER (day < 1) AS 'dim_date/day/>= 1',
        count(*) FILTER (day > 31) AS 'dim_date/day/<= 31',
        count(DISTINCT month) FILTER (month NOT BETWEEN 1 AND 12)
            AS 'dim_date/month/accepted_values'
    FROM dim_date
) ON COLUMNS(*)
UNION ALL FROM (UNPIVOT (
    SELECT count(*) - count(COLUMNS(* EXCLUDE asin)) AS 'dim_product/\0/not_null' FROM dim_product
) ON COLUMNS(*))
UNION ALL FROM (UNPIVOT (
    SELECT count(*) - count(COLUMNS(* EXCLUDE ship_postal_code)) AS 'dim_location/\0/not_null'
    FROM dim_location
) ON COLUMNS(*))
UNION ALL FROM (UNPIVOT (
    SELECT
        count(*) - count(COLUMNS(* EXCLUDE fulfilled_by)) AS 'dim_channel/\0/not_null',
        count(DISTINCT ship_service_level)
            FILTER (ship_service_level NOT IN ('standard', 'expedited'))
            AS 'dim_channel/ship_service_level/accepted_values'
    FROM dim_channel
) ON COLUMNS(*))
UNION ALL FROM (UNPIVOT (
    SELECT
        count(*) - count(COLUMNS(* EXCLUDE courier_status)) AS 'dim_order_status/\0/not_null',
        count(DISTINCT order_status) FILTER (order_status NOT IN (
            'pending', 'shipped', 'delivered', 'returned', 'exception', 'cancelled', 'unknown'
        )) AS 'dim_order_status/order_status/accepted_values'
    FROM dim_order_status
) ON COLUMNS(*))
UNION ALL
SELECT
    format('dim_{0}/{0}_sk/unique', subject),
    (SELECT count(*) FROM unique_failing_values WHERE model = 'dim_' || subject)
FROM unnest(['date', 'product', 'location', 'channel', 'order_status']) AS subjects(subject)
