-- uses: live_bookings
SELECT appointment_id, delivery_id, version_saved_at, live_since, kind, report_year, email, type_name,
       datetime
FROM live_bookings
