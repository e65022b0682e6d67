-- uses: routed_events, member_status_lookup
-- The events that go into both transaction tables.
SELECT delivery_id, e.report_year, worksheet, e.appointment_id, name, e.email, phone, type_name,
       date_text AS order_placed, '$' || TRY_CAST(price AS DOUBLE) AS list_price,
       '$' || TRY_CAST(amount_paid AS DOUBLE) AS amount_paid, paid, member_status
FROM routed_events e
JOIN member_status_lookup m ON m.appointment_id = e.appointment_id AND m.saved_at = e.version_saved_at
WHERE route LIKE '%ledger'
