-- uses: current_orders
WITH sightings AS (
    SELECT customer_email AS email, created_on, order_id, b.address1, b.address2, b.city, b.state,
           b.postal_code, [b.address1, b.address2, b.city, b.state, b.postal_code] AS address
    FROM (SELECT *, billing_address AS b FROM current_orders)
    WHERE customer_email <> '' AND b.address1 <> ''
), islands AS (
    SELECT *, row_number() OVER (PARTITION BY email ORDER BY created_on, order_id) AS place,
           place - row_number() OVER (PARTITION BY email, address ORDER BY created_on, order_id) AS island
    FROM sightings
)
SELECT email, row_number() OVER moves AS period_no, address1, address2, city, state, postal_code,
       min(created_on) AS valid_from, lead(min(created_on)) OVER moves AS valid_to,
       count(*) AS order_count
FROM islands GROUP BY email, island, address1, address2, city, state, postal_code
WINDOW moves AS (PARTITION BY email ORDER BY min(place))
