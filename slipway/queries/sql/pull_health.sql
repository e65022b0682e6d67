-- uses: page_chain_walk
SELECT first_page_id, feed, pull_complete, page_no AS pages, docs_before + docs AS docs,
       page_id AS last_page_id
FROM page_chain_walk QUALIFY page_no = max(page_no) OVER (PARTITION BY first_page_id)
