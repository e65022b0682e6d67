-- uses: order_hooks_validate
-- The valid deliveries, served one at a time against the ids that have gone in so far.
WITH RECURSIVE queue AS MATERIALIZED (
    SELECT row_number() OVER (ORDER BY received_at, delivery_id) AS turn, delivery_id, received_at,
           CASE WHEN json_valid(body) THEN body::JSON END AS sent,
           json_extract_string(sent, '$.lineItems[*].id') AS ids
    FROM order_hooks JOIN order_hooks_validate USING (delivery_id) WHERE verdict = 'valid'
), checked AS MATERIALIZED (
    SELECT turn, ids, turn IN (SELECT turn FROM (SELECT turn, unnest(ids) AS id FROM queue)
                               JOIN order_lines USING (id)) AS was_stored
    FROM queue
), served (turn, is_inserted, taken) AS (
    SELECT 0::BIGINT, false, []::VARCHAR[]
    UNION ALL
    SELECT c.turn, NOT (c.was_stored OR list_has_any(s.taken, c.ids)),
           CASE WHEN c.was_stored OR list_has_any(s.taken, c.ids) THEN s.taken ELSE s.taken || c.ids END
    FROM served s JOIN checked c ON c.turn = s.turn + 1
)
SELECT queue.*, was_stored, is_inserted FROM queue JOIN checked USING (turn) JOIN served USING (turn)
