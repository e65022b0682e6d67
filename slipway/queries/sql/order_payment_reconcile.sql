-- uses: current_orders, current_payments
WITH paid AS (
    SELECT sales_order_id AS order_id, count(*) AS documents,
           sum(TRY_CAST(total.value AS DECIMAL(20, 2))) AS amount
    FROM current_payments WHERE voided IS NOT TRUE AND len(payments) > 0 GROUP BY sales_order_id
)
SELECT order_id, order_number, TRY_CAST(grand_total.value AS DECIMAL(12, 2)) AS order_total,
       coalesce(documents, 0) AS payment_count, coalesce(amount, 0) AS paid_total,
       CASE WHEN order_number IS NULL THEN 'no_order' WHEN order_total IS NULL THEN 'unknown_total'
            WHEN order_total = paid_total THEN 'matched' WHEN payment_count = 0 THEN 'unpaid'
            WHEN paid_total < order_total THEN 'underpaid' ELSE 'overpaid' END AS status
FROM current_orders FULL JOIN paid USING (order_id)
