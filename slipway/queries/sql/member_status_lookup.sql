-- uses: appointment_versions, member_cells
SELECT appointment_id, version_saved_at AS saved_at, email, report_year,
       CASE WHEN EXISTS (SELECT 1 FROM member_cells c
                         WHERE c.report_year = v.report_year AND c.cell = v.email)
            THEN 'Member' ELSE 'Non-Member' END AS member_status
FROM appointment_versions v
