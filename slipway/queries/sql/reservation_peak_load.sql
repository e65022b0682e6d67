-- uses: timed_bookings
WITH reserved AS (
    SELECT * FROM timed_bookings WHERE kind = 'reservation'
), loads AS (
    SELECT *, (SELECT count(*) FROM reserved other
               WHERE other.type_name IS NOT DISTINCT FROM own.type_name
                 AND other.booking_date = own.booking_date
                 AND other.opens <= own.opens AND own.opens < other.closes) AS in_use
    FROM reserved own
)
SELECT type_name, booking_date, count(*) AS bookings, sum(closes - opens)::BIGINT AS booked_minutes,
       max(in_use) AS peak, first(opens ORDER BY in_use DESC, opens) AS peak_minute
FROM loads GROUP BY type_name, booking_date
