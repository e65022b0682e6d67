-- uses: folded_versions
-- Every row of order_docs as one wide row.
SELECT * FROM folded_versions WHERE page_id IS NULL
