-- uses: single_payments
WITH shop AS (
    SELECT charge_id, coalesce(sum(amount), 0) AS shop_amount, coalesce(sum(fee), 0) AS shop_fee
    FROM single_payments WHERE provider = 'CARDWAY' GROUP BY charge_id
), bank AS (
    SELECT source_id AS charge_id, sum(amount * 0.01) AS bank_amount, sum(fee * 0.01) AS bank_fee
    FROM (SELECT DISTINCT * FROM balance_txns) WHERE reporting_category = 'charge' GROUP BY source_id
)
SELECT *, CASE WHEN bank_amount IS NULL THEN 'shop_only' WHEN shop_amount IS NULL THEN 'bank_only'
               WHEN shop_amount <> bank_amount THEN 'amount_differs'
               WHEN shop_fee <> bank_fee THEN 'fee_differs' ELSE 'matched' END AS status
FROM shop FULL JOIN bank USING (charge_id) WHERE charge_id IS NOT NULL
