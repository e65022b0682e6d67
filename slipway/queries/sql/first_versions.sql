-- Each appointment as it was booked, once.
SELECT * FROM appointments QUALIFY row_number() OVER (PARTITION BY id ORDER BY saved_at) = 1
