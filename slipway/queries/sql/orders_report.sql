-- uses: folded_orders
SELECT member.order_number, member.name, member.email, member.secondary_name,
       member.secondary_email, member.membership_type, member.renewal_type,
       fulfillment, price, discount,
       member.* EXCLUDE (order_number, name, email, secondary_name, secondary_email,
                         membership_type, renewal_type),
       boat.*
FROM folded_orders WHERE report_year = 2023 AND is_reported
