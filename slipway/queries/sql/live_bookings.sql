-- uses: routed_events
-- For each booking with an add that no removal follows, the event that last set its content.
WITH lasting AS (
    SELECT appointment_id, min(received_at) AS live_since FROM routed_events added
    WHERE route LIKE 'add%' AND NOT EXISTS (
        SELECT 1 FROM routed_events later
        WHERE later.appointment_id = added.appointment_id AND later.turn > added.turn
          AND later.route LIKE 'remove%')
    GROUP BY appointment_id
)
SELECT *, if(has_forms, 'lesson', 'reservation') AS kind
FROM routed_events JOIN lasting USING (appointment_id)
WHERE route LIKE 'add%' OR route = 'update'
QUALIFY turn = max(turn) OVER (PARTITION BY appointment_id)
