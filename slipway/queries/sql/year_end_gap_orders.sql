-- uses: folded_orders
SELECT order_id, member.order_number, member.email AS customer_email, modified_on,
       year(created_on) AS created_year, report_year,
       CASE WHEN report_year IS NULL THEN 'lost' ELSE 'moved' END AS issue, price AS grand_total
FROM (SELECT * FROM folded_orders
      QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY modified_on DESC) = 1)
WHERE is_reported AND report_year IS DISTINCT FROM year(created_on)
