-- uses: winning_versions
WITH members AS (
    SELECT * EXCLUDE (photo_ok, plan_home_phone) REPLACE (plan_home_phone AS home_phone)
    FROM (SELECT report_year, plan_home_phone, member.* FROM winning_versions)
    WHERE report_year IN (2022, 2023) AND membership_type IS NOT NULL
)
SELECT report_year::VARCHAR AS worksheet, * EXCLUDE (report_year) FROM members
UNION ALL
SELECT 'Prior 2024 All', * EXCLUDE (report_year) FROM members
UNION ALL
SELECT 'Not Renewed', * EXCLUDE (report_year) FROM members
WHERE NOT EXISTS (
    SELECT 1 FROM winning_versions AS later
    WHERE later.modified_on >= '2024-01-01' AND later.modified_on < '2024-12-30'
      AND later.member.email IS NOT DISTINCT FROM members.email)
