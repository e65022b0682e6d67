-- uses: plan_orders
-- One row per customer and year of membership, with all years of that customer.
SELECT email, member_year, count(*) AS orders, last(plan ORDER BY created_on, order_id) AS plan,
       list(member_year) OVER (PARTITION BY email) AS all_years
FROM plan_orders GROUP BY email, member_year
