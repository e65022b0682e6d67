-- uses: order_hooks_validate, served_deliveries
WITH claims AS (
    SELECT delivery_id, turn, is_inserted, unnest(ids) AS id FROM served_deliveries
), outcomes AS (
    SELECT delivery_id, line_count,
           CASE WHEN verdict <> 'valid' THEN verdict WHEN is_inserted THEN 'inserted'
                WHEN was_stored THEN 'already_loaded' ELSE 'duplicate' END AS outcome
    FROM order_hooks_validate LEFT JOIN served_deliveries USING (delivery_id)
)
SELECT delivery_id, outcome,
       CASE WHEN outcome IN ('inserted', 'empty') THEN 200 WHEN outcome = 'invalid_json' THEN 400
            ELSE 500 END AS status_code,
       CASE WHEN outcome = 'inserted' THEN line_count ELSE 0 END AS lines_inserted,
       CASE WHEN outcome = 'duplicate' THEN (
           SELECT arg_min(other.delivery_id, other.turn) FROM claims own JOIN claims other USING (id)
           WHERE own.delivery_id = outcomes.delivery_id AND other.is_inserted) END AS blocked_by,
       CASE WHEN outcome IN ('duplicate', 'already_loaded') THEN (
           SELECT count(*) FROM claims own
           WHERE own.delivery_id = outcomes.delivery_id
             AND own.id NOT IN (SELECT id FROM order_lines)
             AND own.id NOT IN (SELECT id FROM claims WHERE is_inserted)) END AS lines_lost
FROM outcomes
