-- uses: current_orders, current_payments
WITH ordered AS (
    SELECT lower(trim(customer_email, ' ')) AS email,
           last(billing_address.first_name || ' ' || billing_address.last_name
                ORDER BY created_on, order_id) AS name,
           count(*) AS orders, sum(TRY_CAST(grand_total.value AS DECIMAL(20, 2))) AS ordered,
           min(created_on) AS first_order_on, max(created_on) AS last_order_on
    FROM current_orders GROUP BY 1
), paid AS (
    SELECT lower(trim(customer_email, ' ')) AS email, count(*) AS payments,
           sum(TRY_CAST(total.value AS DECIMAL(20, 2))) FILTER (voided IS NOT TRUE) AS paid
    FROM current_payments GROUP BY 1
), types AS (
    SELECT lower(trim(email, ' ')) AS email, type_name, count(*) AS uses
    FROM (SELECT * FROM appointments QUALIFY row_number() OVER (PARTITION BY id ORDER BY saved_at DESC) = 1)
    GROUP BY 1, 2
), booked AS (
    SELECT email, sum(uses)::BIGINT AS bookings,
           first(type_name ORDER BY uses DESC, type_name) FILTER (type_name IS NOT NULL) AS favourite_type
    FROM types GROUP BY email
)
SELECT email, name, coalesce(orders, 0) AS order_count, coalesce(ordered.ordered, 0) AS ordered_total,
       first_order_on, last_order_on, coalesce(payments, 0) AS payment_count,
       coalesce(paid.paid, 0) AS paid_total, coalesce(bookings, 0) AS booking_count, favourite_type
FROM ordered FULL JOIN paid USING (email) FULL JOIN booked USING (email) WHERE email <> ''
