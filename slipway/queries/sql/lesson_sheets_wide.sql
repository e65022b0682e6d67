-- uses: lessons_report
WITH asked AS (
    SELECT DISTINCT report_year, worksheet, question FROM lessons_report WHERE question IS NOT NULL
), given AS (
    SELECT appointment_id, question, arg_min_null(answer, answer_no) AS answer
    FROM lessons_report GROUP BY ALL
)
SELECT b.appointment_id, b.report_year, b.worksheet, name, email, phone, date_requested,
       coalesce(list(asked.question ORDER BY asked.question) FILTER (asked.question IS NOT NULL), [])
           AS questions,
       coalesce(list(given.answer ORDER BY asked.question) FILTER (asked.question IS NOT NULL), [])
           AS answers
FROM lessons_report b
LEFT JOIN asked ON asked.report_year = b.report_year AND asked.worksheet IS NOT DISTINCT FROM b.worksheet
LEFT JOIN given ON given.appointment_id = b.appointment_id AND given.question = asked.question
WHERE answer_no <= 1 GROUP BY ALL
