-- uses: linked_rows, dim_order_status
-- The fact's rows with all columns of their lines.
SELECT line.* REPLACE (member.order_status_sk AS order_status_sk)
FROM linked_rows AS line
JOIN dim_order_status AS member USING (order_status)
WHERE line.batch_no IS NULL
    AND nullif(line.courier_status, 'unknown')
        IS NOT DISTINCT FROM nullif(member.courier_status, 'unknown')
