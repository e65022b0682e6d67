-- uses: booking_transactions
SELECT * EXCLUDE (type_name) FROM booking_transactions
