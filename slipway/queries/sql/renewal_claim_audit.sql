-- uses: plan_orders
SELECT * FROM (
    SELECT order_id, order_number, email, member_year, claim,
           (SELECT max(member_year) FROM plan_orders earlier
            WHERE earlier.email = own.email AND earlier.member_year < own.member_year) AS last_member_year
    FROM plan_orders own WHERE member_year > (SELECT min(member_year) FROM plan_orders))
WHERE (claim = 'New' AND last_member_year IS NOT NULL) OR (claim = 'Renewal' AND last_member_year IS NULL)
