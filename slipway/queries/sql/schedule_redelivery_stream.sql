-- uses: schedule_hooks_parse
WITH marked AS (
    SELECT *, received_at - lag(received_at) OVER alike <= INTERVAL 10 MINUTES AS is_repeat
    FROM schedule_hooks_parse WHERE status = 'ok'
    WINDOW alike AS (PARTITION BY action, appointment_id ORDER BY received_at, delivery_id)
), numbered AS (
    SELECT *, count(*) FILTER (is_repeat IS NOT TRUE) OVER alike AS burst FROM marked
    WINDOW alike AS (PARTITION BY action, appointment_id ORDER BY received_at, delivery_id)
)
SELECT first(delivery_id ORDER BY received_at, delivery_id) AS delivery_id,
       min(received_at) AS received_at, action, appointment_id, count(*) - 1 AS repeats
FROM numbered GROUP BY action, appointment_id, burst
