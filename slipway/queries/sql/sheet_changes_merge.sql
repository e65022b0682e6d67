-- uses: routed_events, member_status_lookup
WITH queue AS (
    SELECT *, row_number() OVER (PARTITION BY report_year, cells[1]
                                 ORDER BY workbook = 'lessons' DESC, tab_no DESC, row_id) - 1 AS ahead
    FROM sheet_rows
), edits AS (
    SELECT turn, route, e.report_year, e.appointment_id,
           [e.appointment_id, name, e.email, phone, date_text] || if(
               has_forms, [answer.value FOR answer IN flatten([form."values" FOR form IN forms])],
               [start_time, end_time, type_name, member_status]) AS written,
           (SELECT count(*) FROM routed_events earlier
            WHERE earlier.appointment_id = e.appointment_id AND earlier.report_year = e.report_year
              AND earlier.route LIKE 'remove%' AND earlier.turn < e.turn) AS ahead
    FROM routed_events e
    JOIN member_status_lookup m ON m.appointment_id = e.appointment_id AND m.saved_at = e.version_saved_at
    WHERE route = 'update' OR route LIKE 'remove%'
), hits AS (
    SELECT row_id, turn, route, written FROM edits
    JOIN queue ON queue.report_year = edits.report_year AND queue.cells[1] = edits.appointment_id
              AND queue.ahead = edits.ahead
), final_cells AS (
    SELECT row_id, place, arg_max_null(cell, turn) AS cell
    FROM (SELECT row_id, turn, generate_subscripts(written, 1) AS place, unnest(written) AS cell FROM hits
          UNION ALL
          SELECT row_id, 0, generate_subscripts(cells, 1), unnest(cells) FROM sheet_rows)
    GROUP BY row_id, place
)
SELECT row_id, workbook, report_year, worksheet,
       coalesce((SELECT list(cell ORDER BY place) FROM final_cells f WHERE f.row_id = s.row_id), cells)
           AS cells,
       (SELECT count(*) FROM hits WHERE hits.row_id = s.row_id) AS updates
FROM sheet_rows s WHERE row_id NOT IN (SELECT row_id FROM hits WHERE route <> 'update')
