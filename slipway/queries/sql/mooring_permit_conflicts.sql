-- uses: line_answers
WITH claims AS (
    SELECT l.id, l.created_on, l.order_number, lower(trim(l.customer_email, ' ')) AS customer,
           upper(regexp_replace(a.value, '[^A-Za-z0-9]', '', 'g')) AS permit
    FROM order_lines l JOIN line_answers a ON a.id = l.id AND a.label = 'Town Boat Permit #'
)
SELECT year(created_on) AS order_year, permit, count(DISTINCT customer) AS customers,
       count(DISTINCT id) AS line_count,
       first(order_number ORDER BY created_on, id) AS first_order_number,
       first(customer ORDER BY created_on, id) AS first_customer
FROM claims WHERE customer <> '' AND regexp_matches(permit, '\d')
GROUP BY order_year, permit HAVING customers > 1
