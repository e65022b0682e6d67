-- uses: memberships_report
WITH contacts AS (
    SELECT lower(trim(email, ' ')) AS email, 'primary' AS member_role, name, order_number
    FROM memberships_report
    UNION ALL
    SELECT lower(trim(secondary_email, ' ')), 'secondary', secondary_name, order_number
    FROM memberships_report
)
SELECT *, count(DISTINCT order_number) OVER (PARTITION BY email) AS order_count
FROM contacts
WHERE NOT regexp_matches(email, '[\s\v\x85\pZ]') AND email LIKE '_%@%.%' AND email NOT LIKE '%@%@%'
QUALIFY row_number() OVER (
    PARTITION BY email ORDER BY member_role, order_number DESC, name NULLS LAST) = 1
