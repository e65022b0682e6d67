-- uses: routed_events
SELECT delivery_id, appointment_id, e.report_year, row_id, workbook, s.worksheet,
       count(row_id) OVER (PARTITION BY delivery_id) AS candidates,
       EXISTS (SELECT 1 FROM sheet_rows other
               WHERE other.cells[1] = appointment_id AND other.report_year <> e.report_year)
           AS in_other_year
FROM routed_events e
LEFT JOIN sheet_rows s ON s.report_year = e.report_year AND s.cells[1] = appointment_id
WHERE route = 'update' OR route LIKE 'remove%'
QUALIFY row_number() OVER (
    PARTITION BY delivery_id ORDER BY workbook = 'lessons' DESC, tab_no DESC, row_id) = 1
