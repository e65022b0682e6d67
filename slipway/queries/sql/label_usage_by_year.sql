-- uses: line_answers
SELECT year(created_on) AS order_year, label, count(*) AS answers, count(DISTINCT id) AS line_count,
       count(DISTINCT id) FILTER (uses > 1) AS repeated_lines,
       count(*) FILTER (value IS NULL OR regexp_full_match(value, '[\s\v\x85\pZ]*')) AS blank_answers,
       count(DISTINCT value) AS distinct_answers, max(length(value)) AS longest
FROM (SELECT *, count(*) OVER (PARTITION BY id, label) AS uses FROM line_answers)
GROUP BY order_year, label
