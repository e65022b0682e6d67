-- uses: served_deliveries
-- The flat rows of the deliveries that go in.
SELECT delivery_id, received_at, item ->> 'id' AS id, sent ->> 'orderNumber' AS order_number,
       regexp_extract(sent ->> 'createdOn', '^.{10}(.[\d:.]+)?')::TIMESTAMP AS created_on,
       regexp_extract(sent ->> 'modifiedOn', '^.{10}(.[\d:.]+)?')::TIMESTAMP AS modified_on,
       sent ->> 'channel' AS channel, (sent ->> 'testmode')::BOOLEAN AS testmode,
       sent ->> 'customerEmail' AS customer_email,
       billing ->> 'firstName' AS billing_first_name, billing ->> 'lastName' AS billing_last_name,
       billing ->> 'address1' AS billing_address1, billing ->> 'address2' AS billing_address2,
       billing ->> 'city' AS billing_city, billing ->> 'state' AS billing_state,
       billing ->> 'countryCode' AS billing_country_code,
       billing ->> 'postalCode' AS billing_postal_code, billing ->> 'phone' AS billing_phone,
       sent ->> 'fulfillmentStatus' AS fulfillment_status, item ->> 'id' AS line_item_id,
       item ->> 'variantId' AS variant_id, (item -> 'variantOptions')::VARCHAR AS variant_options,
       item ->> 'sku' AS sku, item ->> 'productId' AS product_id,
       item ->> 'productName' AS product_name, (item ->> 'quantity')::INTEGER AS quantity,
       (item ->> '$.unitPricePaid.value')::DECIMAL(10, 2) AS unit_price_paid,
       item ->> 'imageUrl' AS image_url, item ->> 'lineItemType' AS line_item_type,
       (item -> 'customizations')::VARCHAR AS customizations,
       (sent ->> '$.subtotal.value')::DECIMAL(10, 2) AS subtotal,
       (sent ->> '$.shippingTotal.value')::DECIMAL(10, 2) AS shipping_total,
       (sent ->> '$.discountTotal.value')::DECIMAL(10, 2) AS discount_total,
       (sent ->> '$.taxTotal.value')::DECIMAL(10, 2) AS tax_total,
       (sent ->> '$.refundedTotal.value')::DECIMAL(10, 2) AS refunded_total,
       (sent ->> '$.grandTotal.value')::DECIMAL(10, 2) AS grand_total,
       sent ->> 'channelName' AS channel_name,
       sent ->> 'externalOrderReference' AS external_order_reference,
       regexp_extract(sent ->> 'fulfilledOn', '^.{10}(.[\d:.]+)?')::TIMESTAMP AS fulfilled_on,
       sent ->> 'priceTaxInterpretation' AS price_tax_interpretation
FROM (SELECT *, sent -> 'billingAddress' AS billing, unnest(json_extract(sent, '$.lineItems[*]')) AS item
      FROM served_deliveries WHERE is_inserted)
