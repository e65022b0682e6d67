-- uses: pulled_orders
SELECT page_id, doc_no, order_id, order_number, created_on, modified_on, customer_email,
       fulfillment_status, TRY_CAST(grand_total.value AS DECIMAL(12, 2)) AS grand_total,
       coalesce(len(line_items), 0) AS line_count,
       coalesce(list_sum([len(item.customizations) FOR item IN line_items]), 0)::INTEGER AS answer_count
FROM pulled_orders
