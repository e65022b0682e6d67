-- uses: schedule_hooks_parse, appointment_versions
-- Each readable event with its turn, its appointment version and its route.
SELECT row_number() OVER (ORDER BY received_at, delivery_id) AS turn, delivery_id, received_at,
       e.appointment_id, action, v.* EXCLUDE (appointment_id),
       CASE WHEN report_year IS NULL THEN 'no_appointment'
            WHEN action = 'scheduled' THEN if(has_forms, 'add_lesson', 'add_reservation')
            WHEN action IN ('rescheduled', 'changed') THEN 'update'
            WHEN action = 'canceled' THEN if(has_forms, 'remove_and_ledger', 'remove')
            WHEN action = 'order.completed' THEN 'ledger'
            ELSE 'ignored' END AS route
FROM (FROM schedule_hooks_parse WHERE status = 'ok') e
ASOF LEFT JOIN appointment_versions v
    ON v.appointment_id = e.appointment_id AND v.version_saved_at <= e.received_at
