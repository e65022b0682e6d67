-- uses: folded_orders, household_groups
WITH housed AS (
    SELECT * FROM folded_orders JOIN household_groups ON email = lower(trim(member.email, ' '))
)
SELECT household, household_size, report_year AS last_member_year, email, member.name,
       member.membership_type
FROM housed
WHERE report_year IN (2020, 2021) AND member.membership_type IS NOT NULL
  AND household NOT IN (SELECT household FROM housed WHERE report_year = 2022)
QUALIFY row_number() OVER (PARTITION BY household ORDER BY modified_on DESC, order_id DESC) = 1
