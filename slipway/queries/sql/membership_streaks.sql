-- uses: member_years
WITH runs AS (
    SELECT *, list_max([y FOR y IN all_years IF y <= member_year AND NOT list_contains(all_years, y - 1)])
                  AS first_year
    FROM member_years
)
SELECT email, first_year, max(member_year) AS last_year, count(*) AS years,
       sum(orders)::BIGINT AS order_count,
       first_year - lag(max(member_year)) OVER (PARTITION BY email ORDER BY first_year) - 1 AS gap_before,
       max(member_year) = (SELECT max(member_year) FROM member_years) AS ongoing
FROM runs GROUP BY email, first_year
