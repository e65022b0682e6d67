-- uses: line_answers
-- Each membership line once per combination of its answers.
SELECT l.id, l.order_number, l.created_on, l.product_name, l.customizations,
       renewal.value AS renewal_type, address.value AS home_address, home.value AS home_phone,
       cell.value AS cell_phone, email.value AS primary_email, contact.value AS emergency_contact,
       contact_phone.value AS emergency_phone, photo.value AS child_photo,
       [p.value, s.value, c1.value, c2.value, c3.value, c4.value, c5.value] AS names
FROM order_lines l
LEFT JOIN line_answers renewal ON renewal.id = l.id AND renewal.label = 'Confirm Membership Type'
LEFT JOIN line_answers address ON address.id = l.id AND address.label IN ('Primary Address', 'Address')
LEFT JOIN line_answers home ON home.id = l.id AND home.label = 'Home Phone'
LEFT JOIN line_answers cell ON cell.id = l.id AND cell.label = 'Cell Phone'
LEFT JOIN line_answers email ON email.id = l.id AND email.label = 'Primary Email'
LEFT JOIN line_answers contact ON contact.id = l.id AND contact.label = 'Emergency Contact Name'
LEFT JOIN line_answers contact_phone
    ON contact_phone.id = l.id AND contact_phone.label = 'Emergency Contact Phone'
LEFT JOIN line_answers photo ON photo.id = l.id AND photo.label = 'Club Photography'
LEFT JOIN line_answers p ON p.id = l.id AND p.label = 'Primary Member Name'
LEFT JOIN line_answers s ON s.id = l.id AND s.label = 'Secondary Member Name'
LEFT JOIN line_answers c1 ON c1.id = l.id AND c1.label = 'Child Family Member #1'
LEFT JOIN line_answers c2 ON c2.id = l.id AND c2.label = 'Child Family Member #2'
LEFT JOIN line_answers c3 ON c3.id = l.id AND c3.label = 'Child Family Member #3'
LEFT JOIN line_answers c4 ON c4.id = l.id AND c4.label = 'Child Family Member #4'
LEFT JOIN line_answers c5 ON c5.id = l.id AND c5.label = 'Child Family Member #5'
WHERE l.product_name ILIKE '%membership%'
