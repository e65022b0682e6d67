-- uses: routed_events
SELECT delivery_id, received_at, appointment_id, action, version_saved_at, report_year, route
FROM routed_events
