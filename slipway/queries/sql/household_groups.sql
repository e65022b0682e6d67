WITH RECURSIVE named AS (
    SELECT year(created_on) AS order_year,
           if(contains(customer_email, '@'), lower(trim(customer_email, ' ')), NULL) AS buyer,
           [lower(trim(answer.value, ' '))
            FOR answer IN flatten([line.customizations FOR line IN line_items])
            IF answer.label = 'Secondary Member Email' AND contains(answer.value, '@')] AS partners
    FROM order_docs
), links AS MATERIALIZED (
    SELECT buyer AS a, unnest(partners) AS b FROM named WHERE buyer IS NOT NULL
    UNION
    SELECT unnest(partners), buyer FROM named WHERE buyer IS NOT NULL
), reached (email, other) AS (
    SELECT email, email FROM (SELECT unnest(list_append(partners, buyer)) AS email FROM named)
    WHERE email IS NOT NULL
    UNION
    SELECT email, b FROM reached JOIN links ON a = other
)
SELECT email, min(other) AS household, count(*) AS household_size, max(order_year) AS last_order_year
FROM reached
LEFT JOIN (SELECT buyer, max(order_year) AS order_year FROM named GROUP BY buyer) ON buyer = other
GROUP BY email
