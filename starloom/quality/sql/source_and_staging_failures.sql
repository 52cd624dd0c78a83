-- uses: stg_sales
-- The failures of each test, which is named by its model, its column and its kind.
UNPIVOT (
    SELECT
        count(*) - count(COLUMNS('^(order_id|order_date|sku)$')) AS 'sale_report/\1/not_null',
        count(DISTINCT nullif(currency, 'INR')) AS 'sale_report/currency/accepted_values',
        count(DISTINCT nullif(ship_country, 'IN')) AS 'sale_report/ship_country/accepted_values'
    FROM sale_report
) ON COLUMNS(*)
UNION ALL FROM (UNPIVOT (
    SELECT count(*) - count(COLUMNS('^(order_id|date|status|sku)$')) AS 'stg_sales/\1/not_null'
    FROM stg_sales
) ON COLUMNS(*))
