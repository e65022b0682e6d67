-- uses: good_pages
WITH RECURSIVE links AS MATERIALIZED (
    SELECT page.page_id, min(following.page_id) AS next_id
    FROM good_pages page
    JOIN good_pages following ON following.feed = page.feed AND following.page_url = page.next_url
    WHERE page.has_next = 'true' GROUP BY page.page_id
), walks (visited) AS (
    SELECT [page_id] FROM good_pages WHERE page_url IS NULL
    UNION ALL
    SELECT list_append(visited, next_id) FROM walks JOIN links ON links.page_id = visited[-1]
    WHERE NOT list_contains(visited, next_id)
)
SELECT visited[1] AS first_page_id, page_id, feed, len(visited) AS page_no, len(documents) AS docs,
       (sum(len(documents)) OVER (PARTITION BY visited[1] ORDER BY len(visited))
           - len(documents))::BIGINT AS docs_before,
       first(has_next) OVER (PARTITION BY visited[1] ORDER BY len(visited) DESC)
           IS NOT DISTINCT FROM 'false' AS pull_complete
FROM walks JOIN good_pages ON page_id = visited[-1]
