WITH fields AS (
    SELECT DISTINCT id AS appointment_id, saved_at, field_name, new_value FROM appointments
    UNPIVOT INCLUDE NULLS (new_value FOR field_name IN (
        first_name, last_name, email, phone, datetime, end_time, type_name, price, amount_paid, paid))
)
SELECT appointment_id, saved_at, field_name, lag(saved_at) OVER versions AS previous_saved_at,
       lag(new_value) OVER versions AS old_value, new_value
FROM fields
WINDOW versions AS (PARTITION BY appointment_id, field_name ORDER BY saved_at)
QUALIFY previous_saved_at IS NOT NULL AND old_value IS DISTINCT FROM new_value
