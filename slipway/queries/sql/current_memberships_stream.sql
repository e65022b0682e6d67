-- uses: folded_orders
SELECT order_id, report_year, member.*
FROM (SELECT * FROM folded_orders
      QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY modified_on DESC) = 1)
WHERE report_year IS NOT NULL AND member.membership_type IS NOT NULL
