-- uses: current_orders, current_payments
WITH shop AS (
    SELECT order_number, true AS in_shop, sum(refunded) AS shop_refund
    FROM (SELECT *, TRY_CAST(refunded_total.value AS DECIMAL(20, 2)) AS refunded FROM current_orders)
    WHERE fulfillment_status = 'CANCELED' OR refunded <> 0 GROUP BY order_number
), bank AS (
    SELECT CASE WHEN starts_with(description, 'Refund of order ') THEN substr(description, 17) END AS order_number,
           -sum(amount * 0.01) AS bank_refund
    FROM (SELECT DISTINCT * FROM balance_txns) WHERE reporting_category = 'refund' GROUP BY ALL
), cards AS (
    SELECT order_number, sum(TRY_CAST(payment.amount.value AS DECIMAL(20, 2))) AS charged
    FROM (SELECT sales_order_id AS order_id, unnest(payments) AS payment FROM current_payments)
    JOIN current_orders USING (order_id)
    WHERE payment.provider = 'CARDWAY' GROUP BY order_number
)
SELECT order_number, shop_refund, bank_refund, coalesce(charged, 0) AS card_paid,
       CASE WHEN in_shop IS NULL THEN 'bank_only'
            WHEN bank_refund IS NULL AND card_paid = 0 THEN 'no_card_payment'
            WHEN bank_refund IS NULL THEN 'not_refunded'
            WHEN shop_refund IS NULL THEN 'unknown_total'
            WHEN shop_refund = bank_refund THEN 'matched' ELSE 'amount_differs' END AS status
FROM shop FULL JOIN bank USING (order_number) LEFT JOIN cards USING (order_number)
