-- uses: winning_versions
SELECT order_id,
       CASE WHEN page_id IS NULL THEN 'kept'
            WHEN order_id IN (SELECT order_id FROM order_docs) THEN 'updated'
            ELSE 'inserted' END AS change,
       page_id, member.order_number, modified_on, member.email AS customer_email,
       fulfillment AS fulfillment_status, price AS grand_total, line_count
FROM winning_versions
