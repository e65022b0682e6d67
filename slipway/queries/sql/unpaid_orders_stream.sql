WITH placed AS (
    SELECT order_id, order_number, created_on, customer_email,
           TRY_CAST(grand_total.value AS DECIMAL(12, 2)) AS grand_total
    FROM order_docs QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY modified_on) = 1
)
SELECT * FROM placed
WHERE grand_total > 0 AND NOT EXISTS (
    SELECT 1 FROM payment_docs p
    WHERE p.sales_order_id = placed.order_id AND voided IS NOT TRUE AND len(payments) > 0
      AND p.created_on BETWEEN placed.created_on AND placed.created_on + INTERVAL 24 HOURS)
