-- The true numbers that distinct_customers_approx estimates.
WITH seen (seen_at, buys, email) AS (
    SELECT created_on, true, lower(trim(customer_email, ' ')) FROM order_docs
    UNION ALL
    SELECT saved_at, false, lower(trim(email, ' ')) FROM appointments
)
SELECT year(seen_at) AS activity_year, month(seen_at) AS activity_month,
       count(DISTINCT email) FILTER (buys) AS buyers, count(DISTINCT email) FILTER (NOT buys) AS bookers,
       count(DISTINCT email) AS people
FROM seen WHERE email <> '' GROUP BY ROLLUP (activity_year, activity_month)
