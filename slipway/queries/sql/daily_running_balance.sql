WITH txns AS (
    SELECT DISTINCT *, make_timestamp(available_on * 1000000)::DATE AS balance_date FROM balance_txns
), days AS (
    SELECT unnest(generate_series(min(balance_date), max(balance_date), INTERVAL 1 DAY))::DATE
               AS balance_date
    FROM txns
), movements AS (
    SELECT balance_date, count(id) AS txns, sum(greatest(amount, 0) * 0.01) AS money_in,
           sum(greatest(-amount, 0) * 0.01) AS money_out, sum(coalesce(fee, 0) * 0.01) AS fees
    FROM days LEFT JOIN txns USING (balance_date) GROUP BY balance_date
)
SELECT *, sum(money_in - money_out - fees) OVER (ORDER BY balance_date) AS balance FROM movements
