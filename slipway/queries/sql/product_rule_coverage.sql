SELECT product_name, line_count, revenue,
       regexp_matches(name, '(Family|Partner|Individual|Emeritus|Junior) Membership$') AS report_plan,
       regexp_full_match(name, 'Shoreline|Water-Row [A-FHI]') AS report_mooring,
       name = 'Mooring Services' AS report_service, contains(name, 'Member') AS nested_roster,
       name ILIKE '%membership%' AS roster_member, name ILIKE '%moorings%' AS roster_mooring,
       name ILIKE '%mooring services%' AS roster_service
FROM (SELECT product_name, coalesce(product_name, '') AS name, count(*) AS line_count,
             coalesce(sum(quantity * unit_price_paid), 0) AS revenue
      FROM order_lines GROUP BY product_name)
