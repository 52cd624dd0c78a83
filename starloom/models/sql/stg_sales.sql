SELECT * EXCLUDE (unnamed_22) RENAME (
    row_index AS "index", order_date AS "date", qty AS quantity, promotion_ids AS promotion_id
)
FROM sale_report
