-- uses: membership_orders
-- Every filled cell of every year's memberships report.
SELECT * FROM (
    SELECT report_year, created_on, unnest(json_extract_string(to_json(member), '$.*')) AS cell
    FROM membership_orders)
WHERE cell <> ''
