-- uses: single_payments
SELECT year(created_on) AS payment_year, provider, card_type, count(*) AS payment_count,
       sum(amount) AS volume, coalesce(sum(fee), 0) AS fees, fees::DOUBLE / volume::DOUBLE AS fee_rate,
       count(*) FILTER (coalesce(fee, 0) = 0) AS without_fee
FROM single_payments WHERE voided IS NOT TRUE AND amount > 0 GROUP BY payment_year, provider, card_type
