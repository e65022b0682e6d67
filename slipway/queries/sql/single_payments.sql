-- uses: current_payments
-- One row per payment in the current documents; fee is null without a readable one.
SELECT created_on, voided, payment.provider, payment.credit_card_type AS card_type,
       payment.external_transaction_id AS charge_id,
       TRY_CAST(payment.amount.value AS DECIMAL(20, 2)) AS amount,
       list_sum([TRY_CAST(f.amount.value AS DECIMAL(20, 2)) FOR f IN payment.processing_fees]) AS fee
FROM (SELECT *, unnest(payments) AS payment FROM current_payments)
