-- uses: timed_bookings
SELECT own.appointment_id, email, booking_date, count(*) AS clashes,
       min(other.appointment_id) AS first_clash_id
FROM timed_bookings own JOIN timed_bookings other USING (email, booking_date)
WHERE email <> '' AND own.appointment_id <> other.appointment_id
  AND own.opens < other.closes AND other.opens < own.closes
GROUP BY ALL
