-- uses: folded_orders
SELECT order_id, member.order_number, modified_on, member.name, member.email, member.home_address,
       member.home_phone, member.cell_phone, member.emergency_phone
FROM folded_orders
