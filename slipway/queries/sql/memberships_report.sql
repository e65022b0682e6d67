-- uses: membership_orders
SELECT member.* FROM membership_orders WHERE report_year = 2023
