-- uses: folded_versions, payment_pages_load, page_chain_walk
WITH pulled (report, page_id, modified_on, email, amount) AS (
    SELECT 'orders', page_id, modified_on, member.email, price FROM folded_versions WHERE is_reported
    UNION ALL
    SELECT 'memberships', page_id, modified_on, member.email, NULL FROM folded_versions
    WHERE member.membership_type IS NOT NULL
    UNION ALL
    SELECT 'moorings', page_id, modified_on, member.email, NULL FROM folded_versions
    WHERE boat.mooring_location IS NOT NULL
    UNION ALL
    SELECT 'payments', page_id, modified_on, customer_email, total FROM payment_pages_load
), stored AS (
    SELECT * FROM pulled JOIN page_chain_walk USING (page_id)
    WHERE pull_complete AND modified_on >= '2024-01-01' AND modified_on < '2024-12-30'
)
SELECT report, 2024 AS report_year, count(page_id) AS row_count, count(DISTINCT email) AS emails,
       sum(amount) AS amount
FROM unnest(['orders', 'memberships', 'moorings', 'payments']) AS reports (report)
LEFT JOIN stored USING (report) GROUP BY report
