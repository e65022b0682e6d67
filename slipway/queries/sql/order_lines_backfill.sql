-- uses: current_orders, order_lines_flatten
SELECT * EXCLUDE (order_id, line_no)
FROM order_lines_flatten SEMI JOIN current_orders USING (order_id, modified_on)
WHERE id IS NOT NULL AND id NOT IN (SELECT id FROM order_lines)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY modified_on DESC, order_id, line_no) = 1
