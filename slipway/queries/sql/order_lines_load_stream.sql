-- uses: inserted_lines
SELECT id, delivery_id, received_at, order_number, created_on, customer_email, product_name, quantity,
       unit_price_paid, grand_total
FROM inserted_lines
