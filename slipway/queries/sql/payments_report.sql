SELECT sales_order_id AS order_id, customer_email AS email,
       strftime(TRY_CAST(payments[1].paid_on[:19] AS TIMESTAMP), '%B %d %Y') AS paid_on,
       TRY_CAST(total.value AS DECIMAL(12, 2)) AS total,
       TRY_CAST(total_taxes.value AS DECIMAL(12, 2)) AS tax,
       CASE WHEN payments[1] IS NOT NULL THEN coalesce(list_sum(
           [TRY_CAST(fee.amount.value AS DECIMAL(12, 2)) FOR fee IN payments[1].processing_fees]), 0)
       END AS processing_fees,
       TRY_CAST(total_net_payment.value AS DECIMAL(12, 2)) AS net_payment,
       TRY_CAST(discounts[1].amount.value AS DECIMAL(12, 2)) AS discount,
       payments[1].credit_card_type AS card_type, payments[1].provider AS provider,
       payments[1].external_transaction_id AS charge_id,
       CASE WHEN voided THEN 'Yes' ELSE 'No' END AS voided,
       nullif(payment_gateway_error, '') AS payment_error
FROM payment_docs WHERE modified_on >= '2023-01-01' AND modified_on < '2023-12-30'
