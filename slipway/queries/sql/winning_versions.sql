-- uses: folded_versions
-- Each order's version after the pulled ones are merged in.
SELECT * FROM folded_versions WHERE order_id IS NOT NULL AND modified_on IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY order_id ORDER BY modified_on DESC, page_id NULLS FIRST, doc_no) = 1
