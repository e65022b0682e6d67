-- Each payment document's latest version, once.
SELECT * FROM payment_docs
QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY modified_on DESC) = 1
