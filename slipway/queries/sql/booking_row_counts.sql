-- uses: routed_events
WITH histories AS (
    SELECT appointment_id, count(*) FILTER (route LIKE 'add%') AS adds,
           count(*) FILTER (route LIKE 'remove%') AS removals,
           list({'live': if(route LIKE 'add%', 1, -1), 'missed': 0, 'peak': 0} ORDER BY turn) AS moves
    FROM routed_events WHERE route LIKE 'add%' OR route LIKE 'remove%' GROUP BY appointment_id
), replayed AS (
    SELECT *, list_reduce(moves, lambda so_far, move: {
                  'live': greatest(so_far.live + move.live, 0),
                  'missed': so_far.missed + if(so_far.live + move.live < 0, 1, 0),
                  'peak': greatest(so_far.peak, so_far.live + move.live)
              }, {'live': 0, 'missed': 0, 'peak': 0}) AS ending
    FROM histories
)
SELECT appointment_id, adds, removals, ending.missed AS missed_removals, ending.live AS live_rows,
       ending.peak AS peak_rows
FROM replayed
