-- uses: line_answers
-- The true count of every answer, of which frequent_answers_approx finds the largest.
SELECT label, lower(trim(value, ' ')) AS answer, count(*) AS uses,
       sum(count(*)) OVER (PARTITION BY label) AS total
FROM line_answers WHERE label IS NOT NULL AND answer <> '' GROUP BY label, answer
