SELECT order_number, min(created_on) AS created_on, max(modified_on) AS modified_on,
       last(customer_email ORDER BY modified_on, id) AS customer_email,
       last(fulfillment_status ORDER BY modified_on, id) AS fulfillment_status,
       last(grand_total ORDER BY modified_on, id) AS grand_total,
       coalesce(sum(quantity * unit_price_paid), 0) AS lines_total,
       list(id ORDER BY id) AS line_ids,
       arg_max(product_name, id) FILTER (regexp_matches(
           product_name, '(Family|Partner|Individual|Emeritus|Junior) Membership$')) AS membership_type,
       arg_max(product_name, id) FILTER (regexp_full_match(
           product_name, 'Shoreline|Water-Row [A-FHI]')) AS mooring_location
FROM order_lines GROUP BY order_number
