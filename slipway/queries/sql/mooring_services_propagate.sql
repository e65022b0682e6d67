-- uses: folded_orders, moorings_report
WITH sourced AS (
    SELECT *, CASE WHEN mooring_services = 'Yes' THEN 'same_order'
                   WHEN email <> '' AND email IN (
                       SELECT member.email FROM folded_orders
                       WHERE report_year = 2023 AND boat.mooring_services = 'Yes'
                         AND boat.mooring_location IS NULL) THEN 'other_order' END AS service_source
    FROM moorings_report
)
SELECT * REPLACE (CASE WHEN service_source IS NULL THEN 'No' ELSE 'Yes' END AS mooring_services)
FROM sourced
