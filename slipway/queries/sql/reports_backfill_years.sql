-- uses: folded_orders, membership_orders
WITH stored (report, report_year, email, amount) AS (
    SELECT 'orders', report_year, member.email, price FROM folded_orders WHERE is_reported
    UNION ALL
    SELECT 'memberships', report_year, member.email, NULL FROM membership_orders
    UNION ALL
    SELECT 'moorings', report_year, member.email, NULL FROM folded_orders
    WHERE boat.mooring_location IS NOT NULL
    UNION ALL
    SELECT 'payments', year(modified_on), customer_email, TRY_CAST(total.value AS DECIMAL(12, 2))
    FROM payment_docs WHERE modified_on < make_date(year(modified_on), 12, 30)
    UNION ALL
    SELECT 'balance', year(make_timestamp(created * 1000000)),
           CASE WHEN starts_with(description, 'Charge for') THEN description[11:] END, amount * 0.01
    FROM balance_txns
)
SELECT report, report_year, count(*) AS row_count, count(DISTINCT email) AS emails,
       sum(amount) AS amount
FROM stored WHERE report_year IS NOT NULL GROUP BY report, report_year
