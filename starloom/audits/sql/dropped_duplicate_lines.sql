-- uses: raw_lines, report_cells
SELECT
    dropped.row_index AS row_id,
    kept.row_index AS kept_row_id,
    dropped.order_id,
    dropped.sku,
    ifnull(
        string_agg(a.column_name, ',' ORDER BY a.position)
            FILTER (a.value IS DISTINCT FROM b.value),
        ''
    ) AS changed_columns
FROM sale_report AS dropped
JOIN raw_lines AS kept
    ON kept.order_id IS NOT DISTINCT FROM dropped.order_id
    AND kept.sku IS NOT DISTINCT FROM dropped.sku
    AND kept.row_index < dropped.row_index
JOIN report_cells AS a ON a.row_index = dropped.row_index
JOIN report_cells AS b ON b.row_index = kept.row_index AND b.position = a.position
WHERE a.column_name NOT IN ('row_index', 'unnamed_22')
GROUP BY ALL
