-- uses: keyed_lines
SELECT DISTINCT order_status_sk, order_status, courier_status, is_cancelled FROM keyed_lines
