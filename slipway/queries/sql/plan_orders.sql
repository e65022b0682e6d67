-- uses: current_orders
-- The current orders that make a customer a member, with their last plan and the form's claim.
WITH planned AS (
    SELECT *, [line FOR line IN line_items IF regexp_matches(
                  line.product_name, '(Family|Partner|Individual|Emeritus|Junior) Membership$')] AS plans
    FROM current_orders
)
SELECT order_id, order_number, customer_email AS email, created_on, year(created_on) AS member_year,
       regexp_extract(plans[-1].product_name,
                      '(Family|Partner|Individual|Emeritus|Junior) Membership$', 1) AS plan,
       [answer.value FOR answer IN flatten([line.customizations FOR line IN plans])
        IF answer.label = 'Confirm Membership Type'][-1] AS claim
FROM planned WHERE len(plans) > 0 AND customer_email <> ''
