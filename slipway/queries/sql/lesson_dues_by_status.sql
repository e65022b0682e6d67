-- uses: live_bookings, member_status_lookup
WITH lessons AS (
    SELECT b.report_year, worksheet, member_status,
           coalesce(TRY_CAST(price AS DECIMAL(20, 2)), 0) AS asked,
           coalesce(TRY_CAST(amount_paid AS DECIMAL(20, 2)), 0) AS given
    FROM live_bookings b
    JOIN member_status_lookup m ON m.appointment_id = b.appointment_id AND m.saved_at = b.version_saved_at
    WHERE kind = 'lesson'
)
SELECT report_year, worksheet, member_status, count(*) AS bookings, sum(asked) AS list_total,
       sum(given) AS paid_total, count(*) FILTER (asked > given) AS owing_bookings,
       sum(greatest(asked - given, 0)) AS due_total
FROM lessons GROUP BY ALL
