-- uses: current_orders
WITH amounts AS (
    SELECT order_id, order_number,
           [l.quantity * TRY_CAST(l.unit_price_paid.value AS DECIMAL(20, 2)) FOR l IN line_items] AS lines,
           TRY_CAST(subtotal.value AS DECIMAL(20, 2)) AS goods,
           TRY_CAST(shipping_total.value AS DECIMAL(20, 2)) AS shipping,
           TRY_CAST(tax_total.value AS DECIMAL(20, 2)) AS tax,
           TRY_CAST(discount_total.value AS DECIMAL(20, 2)) AS discount,
           TRY_CAST(refunded_total.value AS DECIMAL(20, 2)) AS refunded,
           TRY_CAST(grand_total.value AS DECIMAL(20, 2)) AS grand
    FROM current_orders
), rules (order_id, rule_name, order_number, stated, expected) AS (
    SELECT order_id, 'subtotal', order_number, goods,
           CASE WHEN list_count(lines) < len(lines) THEN NULL ELSE coalesce(list_sum(lines), 0) END
    FROM amounts
    UNION ALL
    SELECT order_id, 'grand_total', order_number, grand, goods + shipping + tax - discount FROM amounts
    UNION ALL
    SELECT order_id, 'refund', order_number, refunded, grand FROM amounts
)
SELECT * FROM rules
WHERE stated IS NULL OR expected IS NULL OR stated > expected
   OR (stated < expected AND rule_name <> 'refund')
