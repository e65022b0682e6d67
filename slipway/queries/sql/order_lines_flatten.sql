SELECT item.id, order_number, created_on, modified_on, channel, testmode, customer_email,
       b.first_name AS billing_first_name, b.last_name AS billing_last_name,
       b.address1 AS billing_address1, b.address2 AS billing_address2, b.city AS billing_city,
       b.state AS billing_state, b.country_code AS billing_country_code,
       b.postal_code AS billing_postal_code, b.phone AS billing_phone, fulfillment_status,
       item.id AS line_item_id, item.variant_id,
       to_json([CASE WHEN o IS NOT NULL THEN {'optionName': o.option_name, 'value': o.value} END
                FOR o IN item.variant_options])::VARCHAR AS variant_options,
       item.sku, item.product_id, item.product_name, item.quantity,
       TRY_CAST(item.unit_price_paid.value AS DECIMAL(10, 2)) AS unit_price_paid,
       item.image_url, item.line_item_type, to_json(item.customizations)::VARCHAR AS customizations,
       TRY_CAST(subtotal.value AS DECIMAL(10, 2)) AS subtotal,
       TRY_CAST(shipping_total.value AS DECIMAL(10, 2)) AS shipping_total,
       TRY_CAST(discount_total.value AS DECIMAL(10, 2)) AS discount_total,
       TRY_CAST(tax_total.value AS DECIMAL(10, 2)) AS tax_total,
       TRY_CAST(refunded_total.value AS DECIMAL(10, 2)) AS refunded_total,
       TRY_CAST(grand_total.value AS DECIMAL(10, 2)) AS grand_total,
       channel_name, external_order_reference, fulfilled_on, price_tax_interpretation,
       order_id, line_no
FROM (SELECT *, billing_address AS b, unnest(line_items) AS item,
             generate_subscripts(line_items, 1) AS line_no
      FROM order_docs)
