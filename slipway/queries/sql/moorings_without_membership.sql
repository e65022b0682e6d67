-- uses: membership_orders, moorings_report
WITH addresses AS (
    SELECT report_year, unnest([member.email, member.secondary_email]) AS address
    FROM membership_orders
)
SELECT *, (SELECT max(report_year) FROM addresses
           WHERE report_year < 2023 AND address = email AND address <> '') AS last_member_year
FROM moorings_report
WHERE NOT EXISTS (SELECT 1 FROM addresses WHERE report_year = 2023 AND address = email AND address <> '')
