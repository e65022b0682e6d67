-- uses: live_bookings, booking_transactions
SELECT kind || 's' AS target, delivery_id, appointment_id, report_year,
       if(kind = 'lesson', worksheet, 'Reservations') AS worksheet, name, email, phone
FROM live_bookings
UNION ALL
SELECT 'lesson_transactions', delivery_id, appointment_id, report_year, worksheet, name, email, phone
FROM booking_transactions
UNION ALL
SELECT 'ledger', delivery_id, appointment_id, report_year, 'All Transactions', name, email, phone
FROM booking_transactions
