-- uses: folded_orders
SELECT member.order_number, member.name, member.email, member.home_phone, boat.*
FROM folded_orders WHERE report_year = 2023 AND boat.mooring_location IS NOT NULL
