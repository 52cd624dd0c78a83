-- uses: int_sales, newest_feed_rows
WITH cells AS (
    SELECT order_id, sku, is_new, name, value
    FROM (
        SELECT order_id, sku, batch_no IS NOT NULL AS is_new,
            COLUMNS(* EXCLUDE (row_id, order_id, sku, typed_state, batch_no, exported_at))::TEXT
        FROM (FROM int_sales UNION ALL BY NAME FROM newest_feed_rows)
    ) UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(* EXCLUDE (order_id, sku, is_new))))
), differences AS (
    SELECT [order_id, sku] AS line, string_agg(name, ',' ORDER BY position) AS changed_columns
    FROM (SELECT order_id, sku, name FROM cells GROUP BY ALL HAVING count(DISTINCT [value]) > 1)
    JOIN (
        SELECT column_name AS name, row_number() OVER () AS position FROM (DESCRIBE FROM int_sales)
    )
        USING (name)
    GROUP BY line
)
SELECT
    new.order_id,
    new.sku,
    if(old.row_id IS NULL, 'insert', 'update') AS change,
    changed_columns,
    old.order_status AS old_status,
    new.order_status AS new_status,
    old.order_value AS old_value,
    new.order_value AS new_value
FROM newest_feed_rows AS new
LEFT JOIN int_sales AS old ON [old.order_id, old.sku] IS NOT DISTINCT FROM [new.order_id, new.sku]
LEFT JOIN differences ON line IS NOT DISTINCT FROM [new.order_id, new.sku]
WHERE change = 'insert' OR changed_columns IS NOT NULL
