-- uses: booking_transactions
SELECT * EXCLUDE (worksheet) FROM booking_transactions
