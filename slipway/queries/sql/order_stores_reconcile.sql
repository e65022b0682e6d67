-- uses: current_orders
WITH nested AS (
    SELECT order_number, max(modified_on) AS nested_modified, flatten(list(line_items)) AS items
    FROM current_orders GROUP BY order_number
), flat AS (
    SELECT order_number, max(modified_on) AS flat_modified, list(id ORDER BY id) AS ids,
           sum(quantity * unit_price_paid) AS amount
    FROM order_lines GROUP BY order_number
), sides AS (
    SELECT *, list_sort(list_distinct([item.id FOR item IN items])) AS nested_ids,
           coalesce(list_sum([item.quantity * TRY_CAST(item.unit_price_paid.value AS DECIMAL(20, 2))
                              FOR item IN items]), 0) AS nested_amount,
           coalesce(amount, 0) AS flat_amount
    FROM nested FULL JOIN flat USING (order_number)
)
SELECT order_number, coalesce(len(items), 0) AS nested_lines, coalesce(len(ids), 0) AS flat_lines,
       nested_amount, flat_amount, nested_modified, flat_modified,
       CASE WHEN flat_modified IS NULL THEN 'nested_only'
            WHEN nested_modified IS NULL THEN 'flat_only'
            WHEN nested_ids <> ids THEN 'lines_differ'
            WHEN nested_amount <> flat_amount THEN 'amount_differs'
            WHEN flat_modified < nested_modified THEN 'flat_stale'
            ELSE 'matched' END AS status
FROM sides
