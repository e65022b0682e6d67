WITH lines AS MATERIALIZED (
    SELECT row_number() OVER () AS id, created_on, customer_email, line.product_name,
           line.customizations AS form
    FROM (SELECT *, unnest(line_items) AS line FROM order_docs WHERE year(created_on) = 2023)
    WHERE contains(line.product_name, 'Member')
), answers AS (
    SELECT id, generate_subscripts(form, 1) AS place, unnest(form, recursive := true) FROM lines
), primaries AS (
    SELECT id, arg_min_null(value, place) AS name FROM answers
    WHERE label IN ('Primary Member Name', 'Primary Membership Name') GROUP BY id
)
SELECT DISTINCT l.created_on, l.customer_email AS primary_email, l.product_name,
       person.label AS relation, person.value AS member_name, address.value AS address,
       photo.value AS photography, home.value AS home_phone, cell.value AS cell_phone,
       contact.value AS emergency_contact, contact_phone.value AS emergency_phone,
       CASE WHEN person.label LIKE 'Child%' THEN l.form[person.place + 1].value END AS date_of_birth,
       renewal.value AS renewal_type,
       CASE WHEN person.label NOT LIKE 'Primary%' THEN primaries.name END AS primary_member_name
FROM lines l
JOIN answers person ON person.id = l.id AND person.value <> '' AND regexp_full_match(
    person.label, 'Primary Member(ship)? Name|Secondary Member Name|Child Family Member #[1-4]')
LEFT JOIN primaries ON primaries.id = l.id
LEFT JOIN answers address ON address.id = l.id AND address.label IN ('Address', 'Primary Address')
LEFT JOIN answers photo ON photo.id = l.id AND photo.label = 'Club Photography'
LEFT JOIN answers home ON home.id = l.id AND home.label = 'Home Phone'
LEFT JOIN answers cell ON cell.id = l.id AND cell.label = 'Cell Phone'
LEFT JOIN answers contact ON contact.id = l.id AND contact.label = 'Emergency Contact Name'
LEFT JOIN answers contact_phone
    ON contact_phone.id = l.id AND contact_phone.label = 'Emergency Contact Phone'
LEFT JOIN answers renewal ON renewal.id = l.id AND renewal.label = 'Confirm Membership Type'
