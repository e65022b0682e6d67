-- uses: folded_orders
-- The folded orders that are on some year's memberships report.
SELECT * FROM folded_orders WHERE report_year IS NOT NULL AND member.membership_type IS NOT NULL
