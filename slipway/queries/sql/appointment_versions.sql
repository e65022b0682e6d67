-- Each appointment version once, with the values that the booking reports derive from it.
SELECT DISTINCT * RENAME (id AS appointment_id, saved_at AS version_saved_at),
       TRY_CAST(datetime[:19] AS TIMESTAMP) AS starts_at, year(starts_at) AS report_year,
       coalesce(len(forms), 0) > 0 AS has_forms, first_name || ' ' || last_name AS name,
       replace(regexp_replace(type_name, '[^\pL\pN_]+', ' ', 'g'), '_', ' ') AS worksheet
FROM appointments
