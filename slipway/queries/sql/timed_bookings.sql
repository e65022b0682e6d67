-- uses: live_bookings
-- Live bookings with readable clock times, as minutes after midnight.
SELECT * FROM (
    SELECT appointment_id, kind, email, type_name, starts_at::DATE AS booking_date,
           (epoch(try_strptime(start_time, '%I:%M%p')::TIME) / 60)::INTEGER AS opens,
           (epoch(try_strptime(end_time, '%I:%M%p')::TIME) / 60)::INTEGER AS closes
    FROM live_bookings
    WHERE regexp_full_match(start_time, '[1-9]\d?:\d\d[ap]m')
      AND regexp_full_match(end_time, '[1-9]\d?:\d\d[ap]m'))
WHERE closes > opens
