-- uses: cohort_members
SELECT report_year::VARCHAR AS worksheet, * EXCLUDE (report_year, billing_address) FROM cohort_members
UNION ALL
SELECT 'Prior 2022 All', * EXCLUDE (report_year, billing_address) FROM cohort_members
