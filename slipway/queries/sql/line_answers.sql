-- One row per element of each flat line's form.
SELECT id, created_on, element ->> 'label' AS label, element ->> 'value' AS value
FROM (SELECT id, created_on,
             unnest(CASE WHEN json_valid(customizations)
                         THEN json_extract(customizations, '$[*]') END) AS element
      FROM order_lines)
