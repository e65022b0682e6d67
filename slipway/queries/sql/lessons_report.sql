-- uses: live_bookings
WITH lessons AS (
    SELECT *, flatten([form."values" FOR form IN forms]) AS answers
    FROM live_bookings WHERE kind = 'lesson'
)
SELECT appointment_id, answer_no, report_year, worksheet, name, email, phone,
       date_text AS date_requested, answers[answer_no].name AS question,
       answers[answer_no].value AS answer
FROM (SELECT *, unnest(generate_series(least(len(answers), 1), len(answers))) AS answer_no FROM lessons)
