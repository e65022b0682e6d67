-- Each order's latest version, once.
SELECT * FROM order_docs
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY modified_on DESC) = 1
