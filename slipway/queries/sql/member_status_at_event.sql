-- uses: routed_events, member_cells
WITH events AS (
    SELECT *, (SELECT min(created_on) FROM member_cells c
               WHERE c.report_year = e.report_year AND c.cell = e.email) AS member_since
    FROM routed_events e WHERE route NOT IN ('no_appointment', 'ignored')
)
SELECT delivery_id, appointment_id, report_year, email, member_since,
       if(member_since < date_trunc('hour', received_at), 'Member', 'Non-Member') AS status_then,
       member_since IS NOT NULL AND status_then = 'Non-Member' AS joined_later
FROM events
