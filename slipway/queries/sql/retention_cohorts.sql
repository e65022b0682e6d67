-- uses: member_years
WITH followed AS (
    SELECT member_year AS cohort_year, all_years,
           unnest(generate_series(member_year, (SELECT max(member_year) FROM member_years))) AS later
    FROM member_years WHERE member_year = list_min(all_years)
)
SELECT cohort_year, later AS member_year, count(*) AS cohort_size,
       count(*) FILTER (list_contains(all_years, later)) AS members, members / cohort_size AS retention
FROM followed GROUP BY cohort_year, later
