WITH sales AS (
    SELECT *, year(created_on) AS order_year, month(created_on) AS order_month,
           CASE WHEN product_name ILIKE '%mooring services%' THEN 'service'
                WHEN product_name ILIKE '%membership%' THEN 'membership'
                WHEN regexp_matches(lower(product_name), 'moorings|shoreline|water-row') THEN 'mooring'
                ELSE 'other' END AS kind
    FROM order_lines
)
SELECT order_year, order_month, kind, count(*) AS line_count, count(DISTINCT order_number) AS order_count,
       count(DISTINCT nullif(customer_email, '')) AS customers,
       coalesce(sum(quantity), 0)::BIGINT AS units,
       coalesce(sum(quantity * unit_price_paid), 0) AS revenue
FROM sales
GROUP BY GROUPING SETS (
    (order_year, order_month, kind), (order_year, order_month), (order_year, kind), (order_year), ())
