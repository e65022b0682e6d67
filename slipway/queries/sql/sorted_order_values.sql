-- uses: current_orders
-- All order totals of each year and channel, from which order_value_quantiles_approx picks.
SELECT year(created_on) AS order_year, channel, list(total ORDER BY total) AS totals
FROM (SELECT *, TRY_CAST(grand_total.value AS DECIMAL(12, 2)) AS total FROM current_orders)
WHERE total IS NOT NULL GROUP BY order_year, channel
