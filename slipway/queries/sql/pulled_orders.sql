-- uses: good_pages
-- The orders on good pages, with those columns of order_docs that the reports read.
WITH documents AS (
    SELECT page_id, generate_subscripts(documents, 1) AS doc_no, unnest(documents) AS doc
    FROM good_pages WHERE feed = 'orders'
)
SELECT page_id, doc_no, doc ->> 'orderId' AS order_id, doc ->> 'orderNumber' AS order_number,
       TRY_CAST(doc ->> 'createdOn' AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS created_on,
       TRY_CAST(doc ->> 'modifiedOn' AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS modified_on,
       doc ->> 'customerEmail' AS customer_email, doc ->> 'fulfillmentStatus' AS fulfillment_status,
       {'first_name': doc ->> '$.billingAddress.firstName',
        'last_name': doc ->> '$.billingAddress.lastName',
        'address1': doc ->> '$.billingAddress.address1',
        'address2': doc ->> '$.billingAddress.address2',
        'city': doc ->> '$.billingAddress.city',
        'state': doc ->> '$.billingAddress.state',
        'postal_code': doc ->> '$.billingAddress.postalCode'} AS billing_address,
       {'value': doc ->> '$.discountTotal.value'} AS discount_total,
       {'value': doc ->> '$.grandTotal.value'} AS grand_total,
       [{'product_name': item ->> 'productName',
         'variant_options': [{'option_name': o ->> 'optionName', 'value': o ->> 'value'}
                             FOR o IN json_extract(item, '$.variantOptions[*]')],
         'customizations': [{'label': c ->> 'label', 'value': c ->> 'value'}
                            FOR c IN json_extract(item, '$.customizations[*]')]}
        FOR item IN json_extract(doc, '$.lineItems[*]')] AS line_items
FROM documents
