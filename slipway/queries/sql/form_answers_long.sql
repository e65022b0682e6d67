-- uses: current_orders
WITH lines AS (
    SELECT order_id, generate_subscripts(line_items, 1) AS line_no, unnest(line_items) AS line
    FROM current_orders
), elements (order_id, line_no, kind, element_no, product_name, label, answer) AS (
    SELECT order_id, line_no, 'answer', generate_subscripts(line.customizations, 1),
           line.product_name, unnest(line.customizations, recursive := true)
    FROM lines
    UNION ALL
    SELECT order_id, line_no, 'option', generate_subscripts(line.variant_options, 1),
           line.product_name, unnest(line.variant_options, recursive := true)
    FROM lines
)
SELECT *, lead(answer) OVER (PARTITION BY order_id, line_no, kind ORDER BY element_no) AS next_answer
FROM elements
