-- uses: live_bookings, member_status_lookup
SELECT b.appointment_id, b.report_year, name, b.email, phone, date_text AS date_requested,
       start_time AS time_in, end_time AS time_out, type_name, member_status
FROM live_bookings b
JOIN member_status_lookup m ON m.appointment_id = b.appointment_id AND m.saved_at = b.version_saved_at
WHERE kind = 'reservation'
