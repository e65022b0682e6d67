-- uses: schedule_hooks_parse
SELECT date_trunc('hour', received_at) AS hour_start,
       CASE WHEN status <> 'ok' THEN 'rejected'
            WHEN action IN ('scheduled', 'rescheduled', 'changed', 'canceled', 'order.completed')
                THEN action
            ELSE 'other' END AS category,
       count(*) AS deliveries, count(DISTINCT appointment_id) AS bookings
FROM schedule_hooks_parse GROUP BY hour_start, category
