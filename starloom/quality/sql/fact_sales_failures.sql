-- uses: fact_verdicts
UNPIVOT (
    SELECT
        count(nullif(COLUMNS('^.*/(not_null|>= 0|relationships)$'), false)) AS 'fact_sales/\0',
        count(DISTINCT nullif(currency, 'INR')) AS 'fact_sales/currency/accepted_values'
    FROM fact_verdicts
) ON COLUMNS(*)
