WITH rules (on_line, path, kind, longest) AS (VALUES
    (false, 'orderNumber', 'key', 20), (false, 'createdOn', 'needed time', NULL),
    (false, 'modifiedOn', 'needed time', NULL), (false, 'fulfilledOn', 'time', NULL),
    (false, 'channel', 'text', 20), (false, 'channelName', 'text', 50),
    (false, 'testmode', 'flag', NULL), (false, 'customerEmail', 'text', 255),
    (false, 'fulfillmentStatus', 'text', 20), (false, 'externalOrderReference', 'text', 50),
    (false, 'priceTaxInterpretation', 'text', 20),
    (false, 'billingAddress.firstName', 'text', 50), (false, 'billingAddress.lastName', 'text', 50),
    (false, 'billingAddress.address1', 'text', 255), (false, 'billingAddress.address2', 'text', 255),
    (false, 'billingAddress.city', 'text', 100), (false, 'billingAddress.state', 'text', 20),
    (false, 'billingAddress.countryCode', 'text', 20), (false, 'billingAddress.postalCode', 'text', 20),
    (false, 'billingAddress.phone', 'text', 20),
    (false, 'subtotal.value', 'amount', NULL), (false, 'shippingTotal.value', 'amount', NULL),
    (false, 'discountTotal.value', 'amount', NULL), (false, 'taxTotal.value', 'amount', NULL),
    (false, 'refundedTotal.value', 'amount', NULL), (false, 'grandTotal.value', 'amount', NULL),
    (true, 'id', 'key', 24), (true, 'variantId', 'text', 36), (true, 'sku', 'text', 20),
    (true, 'productId', 'text', 24), (true, 'productName', 'text', 255),
    (true, 'quantity', 'count', NULL), (true, 'unitPricePaid.value', 'amount', NULL),
    (true, 'imageUrl', 'text', 255), (true, 'lineItemType', 'text', 20),
    (true, 'customizations', 'text', NULL)
), bodies AS (
    SELECT delivery_id, CASE WHEN json_valid(body) THEN body::JSON END AS sent,
           json_extract(sent, '$.lineItems[*]') AS items
    FROM order_hooks
), holders AS (
    SELECT delivery_id, false AS on_line, sent AS holder FROM bodies
    UNION ALL
    SELECT delivery_id, true, unnest(items) FROM bodies
), faults AS (
    SELECT delivery_id, bool_or(present IS NOT TRUE) AS lacks_key,
           bool_or(CASE WHEN text IS NULL THEN kind IN ('key', 'needed time')
                        WHEN kind LIKE '%time' THEN TRY_CAST(text AS TIMESTAMPTZ) IS NULL
                        WHEN kind = 'amount' THEN TRY_CAST(text AS DECIMAL(10, 2)) IS NULL
                        WHEN kind = 'count' THEN TRY_CAST(text AS INTEGER)::VARCHAR IS DISTINCT FROM raw
                        WHEN kind = 'flag' THEN raw NOT IN ('true', 'false')
                        ELSE length(text) > longest END) AS has_bad_value
    FROM (SELECT *, json_exists(holder, '$.' || path) AS present, holder ->> ('$.' || path) AS text,
                 json_extract(holder, '$.' || path)::VARCHAR AS raw
          FROM holders JOIN rules USING (on_line))
    GROUP BY delivery_id
)
SELECT delivery_id,
       CASE WHEN sent IS NULL THEN 'invalid_json'
            WHEN json_type(sent, '$.lineItems') IS DISTINCT FROM 'ARRAY' THEN 'missing_field'
            WHEN len(items) = 0 THEN 'empty'
            WHEN lacks_key THEN 'missing_field'
            WHEN has_bad_value THEN 'bad_value'
            WHEN list_unique(json_extract_string(sent, '$.lineItems[*].id')) < len(items)
                THEN 'repeated_line'
            ELSE 'valid' END AS verdict,
       CASE WHEN verdict = 'valid' THEN len(items) END AS line_count
FROM bodies JOIN faults USING (delivery_id)
