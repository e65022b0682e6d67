-- uses: pulled_orders
-- Every stored and pulled order version as one wide row. Stored ones have no page_id.
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, *
    FROM (FROM order_docs UNION ALL BY NAME FROM pulled_orders)
), lines AS (
    SELECT doc, line_no, line.product_name, line.customizations, line.variant_options,
           regexp_matches(line.product_name,
                          '(Family|Partner|Individual|Emeritus|Junior) Membership$') AS is_plan,
           regexp_full_match(line.product_name, 'Shoreline|Water-Row [A-FHI]') AS is_mooring
    FROM (SELECT doc, generate_subscripts(line_items, 1) AS line_no, unnest(line_items) AS line
          FROM docs)
), products AS (
    SELECT doc,
           arg_max(product_name, line_no) FILTER (is_plan) AS membership_type,
           arg_max(product_name, line_no) FILTER (is_mooring) AS mooring_location,
           arg_max_null(variant_options[1].value, line_no)
               FILTER (is_mooring AND len(variant_options) > 0) AS mooring_color,
           bool_or(product_name = 'Mooring Services') AS has_service,
           bool_or(is_plan OR regexp_matches(product_name, '(Shoreline|Water-Row [A-FHI])$'))
               AS is_reported
    FROM lines GROUP BY doc
), answers AS (
    SELECT doc, [line_no, place] AS position,
           CASE WHEN is_plan AND answer.label = 'Home Phone' THEN 'phone'
                WHEN is_mooring AND answer.label = 'Phone' THEN 'phone'
                WHEN is_plan THEN 'plan/' || answer.label
                WHEN is_mooring THEN 'mooring/' || answer.label END AS question,
           CASE WHEN is_plan AND answer.label IN ('Home Phone', 'Cell Phone', 'Emergency Contact Phone')
                THEN regexp_replace(answer.value, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')
                ELSE answer.value END AS given,
           customizations[place + 1].value AS following
    FROM (SELECT *, generate_subscripts(customizations, 1) AS place, unnest(customizations) AS answer
          FROM lines)
), forms AS (
    SELECT doc, map_from_entries(list((question, answer))) AS form
    FROM (SELECT doc, question, arg_max({'given': given, 'following': following}, position) AS answer
          FROM answers WHERE question IS NOT NULL GROUP BY doc, question)
    GROUP BY doc
)
SELECT order_id, page_id, doc_no, created_on, modified_on, is_reported, billing_address,
       CASE WHEN modified_on < make_date(year(modified_on), 12, 30) THEN year(modified_on) END
           AS report_year,
       struct_pack(
           order_number,
           name := billing_address.first_name || ' ' || billing_address.last_name,
           email := customer_email,
           secondary_name := form['plan/Secondary Member Name'].given,
           secondary_email := form['plan/Secondary Member Email'].given,
           membership_type,
           renewal_type := form['plan/Confirm Membership Type'].given,
           home_address := CASE
               WHEN map_contains(form, 'plan/Primary Address') THEN form['plan/Primary Address'].given
               ELSE billing_address.address1 || coalesce(' ' || billing_address.address2, '') || ', '
                    || billing_address.city || ', ' || billing_address.state || ' '
                    || billing_address.postal_code END,
           home_phone := form['phone'].given,
           cell_phone := form['plan/Cell Phone'].given,
           emergency_contact := form['plan/Emergency Contact Name'].given,
           emergency_phone := form['plan/Emergency Contact Phone'].given,
           child1_name := form['plan/Child Family Member #1'].given,
           child1_dob := form['plan/Child Family Member #1'].following,
           child2_name := form['plan/Child Family Member #2'].given,
           child2_dob := form['plan/Child Family Member #2'].following,
           child3_name := form['plan/Child Family Member #3'].given,
           child3_dob := form['plan/Child Family Member #3'].following,
           child4_name := form['plan/Child Family Member #4'].given,
           child4_dob := form['plan/Child Family Member #4'].following,
           child5_name := form['plan/Child Family Member #5'].given,
           child5_dob := form['plan/Child Family Member #5'].following,
           photo_ok := CASE
               WHEN form['plan/Club Photography'].given = 'The club may publish my child''s photo.'
                   THEN 'Yes'
               WHEN map_contains(form, 'plan/Club Photography') THEN 'No'
               ELSE 'Not Applicable' END
       ) AS member,
       struct_pack(
           mooring_location,
           mooring_color,
           boat_type := form['mooring/Type of Boat'].given,
           boat_color := form['mooring/Boat Color'].given,
           town_permit_no := form['mooring/Town Boat Permit #'].given,
           mooring_services := CASE WHEN has_service THEN 'Yes' ELSE 'No' END
       ) AS boat,
       (SELECT arg_max_null(a.given, a.position) FROM answers a JOIN lines l
            ON l.doc = a.doc AND l.line_no = a.position[1]
        WHERE a.doc = docs.doc AND a.question = 'phone' AND l.is_plan) AS plan_home_phone,
       fulfillment_status AS fulfillment,
       TRY_CAST(grand_total.value AS DECIMAL(12, 2)) AS price,
       TRY_CAST(discount_total.value AS DECIMAL(12, 2)) AS discount,
       coalesce(len(line_items), 0) AS line_count
FROM docs LEFT JOIN products USING (doc) LEFT JOIN forms USING (doc)
