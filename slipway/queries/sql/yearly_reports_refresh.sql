-- uses: reports_backfill_years
SELECT report, 2023 AS report_year, coalesce(row_count, 0) AS row_count,
       coalesce(emails, 0) AS emails, amount
FROM unnest(['orders', 'memberships', 'moorings', 'payments', 'balance']) AS reports (report)
LEFT JOIN (FROM reports_backfill_years WHERE report_year = 2023) USING (report)
