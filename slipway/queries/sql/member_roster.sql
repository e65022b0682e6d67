-- uses: membership_combinations
SELECT id, order_number, created_on, product_name, renewal_type, home_address, home_phone, cell_phone,
       member_name, primary_email, emergency_contact, emergency_phone, child_photo, customizations,
       CASE place WHEN 1 THEN 'Primary' WHEN 2 THEN 'Secondary' ELSE 'Child' END || ' Member'
           AS relationship,
       names[1] AS primary_name
FROM (SELECT *, unnest(names) AS member_name, generate_subscripts(names, 1) AS place
      FROM membership_combinations)
WHERE year(created_on) = 2023 AND member_name <> ''
