-- uses: membership_orders
-- The memberships of the two years before the renewal campaign.
SELECT report_year, billing_address, * EXCLUDE (report_year, billing_address, photo_ok, plan_home_phone)
           REPLACE (plan_home_phone AS home_phone)
FROM (SELECT report_year, billing_address, plan_home_phone, member.* FROM membership_orders)
WHERE report_year IN (2020, 2021)
