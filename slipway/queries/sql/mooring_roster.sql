-- uses: line_answers
WITH options AS (
    SELECT id, element ->> 'optionName' AS name, element ->> 'value' AS value
    FROM (SELECT id, unnest(CASE WHEN json_valid(variant_options)
                                 THEN json_extract(variant_options, '$[*]') END) AS element
          FROM order_lines)
)
SELECT l.product_name AS location, holder.value AS primary_name, email.value AS primary_email,
       boat.value AS type_of_boat, color.value AS color, letter.value AS letter,
       CASE WHEN l.product_name ILIKE '%shoreline%' OR water_row.value IS NULL THEN 'Shoreline'
            ELSE water_row.value END AS mooring_row,
       permit.value AS town_boat_permit, features.value AS identify_boat, address.value AS address,
       phone.value AS phone,
       CASE WHEN l.order_number IN (SELECT order_number FROM order_lines
                                    WHERE product_name ILIKE '%mooring services%')
            THEN 'Yes' ELSE 'No' END AS mooring_services
FROM order_lines l
JOIN line_answers holder ON holder.id = l.id AND holder.label = 'Name' AND holder.value <> ''
LEFT JOIN line_answers email ON email.id = l.id AND email.label = 'Email'
LEFT JOIN line_answers boat ON boat.id = l.id AND boat.label = 'Type of Boat'
LEFT JOIN line_answers color ON color.id = l.id AND color.label = 'Boat Color'
LEFT JOIN line_answers permit ON permit.id = l.id AND permit.label = 'Town Boat Permit #'
LEFT JOIN line_answers features
    ON features.id = l.id AND features.label = 'Identifying features of the boat'
LEFT JOIN line_answers address ON address.id = l.id AND address.label = 'Address'
LEFT JOIN line_answers phone ON phone.id = l.id AND phone.label = 'Phone'
LEFT JOIN line_answers wish ON wish.id = l.id AND wish.label = 'Location'
LEFT JOIN options letter ON letter.id = l.id AND letter.name = 'Letter'
LEFT JOIN options water_row ON water_row.id = l.id AND water_row.name = 'Row'
WHERE year(l.created_on) = 2023 AND l.product_name ILIKE '%moorings%'
