-- Successful replies that hold a list of documents.
WITH replies AS (
    SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS reply
    FROM api_pages WHERE http_status = 200
), lists AS (
    SELECT *, CASE feed WHEN 'orders' THEN reply -> '$.result'
                        WHEN 'payments' THEN reply -> '$.documents' END AS documents
    FROM replies
)
SELECT page_id, feed, page_url, json_extract(documents, '$[*]') AS documents,
       reply ->> '$.pagination.hasNextPage' AS has_next,
       reply ->> '$.pagination.nextPageUrl' AS next_url
FROM lists WHERE json_type(documents) = 'ARRAY'
