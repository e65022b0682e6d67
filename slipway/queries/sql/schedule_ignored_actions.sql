-- uses: routed_events
SELECT action, count(*) AS deliveries, min(received_at) AS first_received_at,
       max(received_at) AS last_received_at
FROM routed_events WHERE route = 'ignored' GROUP BY action
