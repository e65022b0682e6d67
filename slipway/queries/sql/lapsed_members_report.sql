-- uses: cohort_members
SELECT * EXCLUDE (report_year, billing_address) FROM cohort_members AS earlier
WHERE NOT EXISTS (
    SELECT 1 FROM order_docs
    WHERE modified_on >= '2022-01-01' AND modified_on < '2022-12-30'
      AND customer_email IS NOT DISTINCT FROM earlier.email)
