-- uses: good_pages
SELECT page_id, doc_no, doc ->> 'paymentId' AS payment_id, doc ->> 'salesOrderId' AS sales_order_id,
       TRY_CAST(doc ->> 'modifiedOn' AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS modified_on,
       doc ->> 'customerEmail' AS customer_email,
       CASE (doc -> 'voided')::VARCHAR WHEN 'true' THEN true WHEN 'false' THEN false END AS voided,
       TRY_CAST(doc ->> '$.total.value' AS DECIMAL(12, 2)) AS total,
       coalesce(len(json_extract(doc, '$.payments[*]')), 0) AS payment_count,
       coalesce(list_sum([
           TRY_CAST(fee AS DECIMAL(12, 2))
           FOR fee IN json_extract_string(doc, '$.payments[*].processingFees[*].amount.value')
       ]), 0) AS fee_total
FROM (SELECT page_id, generate_subscripts(documents, 1) AS doc_no, unnest(documents) AS doc
      FROM good_pages WHERE feed = 'payments')
