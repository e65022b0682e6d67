-- uses: schedule_hooks_parse
WITH marked AS (
    SELECT *, received_at - lag(received_at) OVER booking > INTERVAL 30 MINUTES AS opens
    FROM schedule_hooks_parse WHERE status = 'ok'
    WINDOW booking AS (PARTITION BY appointment_id ORDER BY received_at, delivery_id)
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER booking AS burst FROM marked
    WINDOW booking AS (PARTITION BY appointment_id ORDER BY received_at, delivery_id)
)
SELECT appointment_id, min(received_at) AS session_start, max(received_at) AS session_end,
       count(*) AS deliveries, first(action ORDER BY received_at, delivery_id) AS first_action,
       last(action ORDER BY received_at, delivery_id) AS last_action
FROM numbered GROUP BY appointment_id, burst
