-- uses: line_answers, membership_combinations
WITH counted AS (
    SELECT id, order_number, year(created_on) AS order_year, count(*) AS combinations,
           sum(len([name FOR name IN names IF name <> ''])) AS roster_rows
    FROM membership_combinations GROUP BY ALL
)
SELECT id, order_number, order_year,
       CASE WHEN roster_rows = 0 THEN 'missing' ELSE 'multiplied' END AS issue, combinations,
       (SELECT count(*) FROM line_answers a
        WHERE a.id = counted.id AND value <> '' AND regexp_full_match(
            label, '(Primary|Secondary) Member Name|Child Family Member #[1-5]')) AS people,
       roster_rows::BIGINT AS roster_rows
FROM counted WHERE roster_rows = 0 OR combinations > 1
