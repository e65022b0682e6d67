-- uses: single_payments
WITH fitted AS (
    SELECT *, regr_slope(fee, amount) OVER card AS slope, regr_intercept(fee, amount) OVER card AS base
    FROM single_payments WHERE amount > 0 AND fee IS NOT NULL
    WINDOW card AS (PARTITION BY provider, card_type)
)
SELECT provider, card_type, count(*) AS payment_count,
       if(count(DISTINCT amount) > 1, round(min(slope), 6), NULL) AS rate,
       if(count(DISTINCT amount) > 1, round(min(base), 6), NULL) AS fixed_fee,
       if(count(DISTINCT amount) > 1, round(sqrt(avg((fee - slope * amount - base) ** 2)), 6), NULL)
           AS rmse
FROM fitted GROUP BY provider, card_type
