-- uses: routed_events
WITH notices AS (
    SELECT report_year, type_name,
           (epoch_us(TRY_CAST(datetime AS TIMESTAMPTZ)) - epoch_us(received_at)) / 3.6e9 AS hours
    FROM routed_events WHERE route LIKE 'remove%'
    QUALIFY turn = min(turn) OVER (PARTITION BY appointment_id)
)
SELECT report_year, type_name, count(*) AS cancellations, count(*) FILTER (hours < 0) AS after_start,
       count(*) FILTER (hours >= 0 AND hours < 24) AS within_day, median(hours) AS median_notice_hours
FROM notices GROUP BY report_year, type_name
