-- uses: member_years
WITH calendar AS (
    SELECT unnest(generate_series(min(member_year), max(member_year))) AS member_year FROM member_years
)
SELECT member_year, count(email) AS members,
       count(*) FILTER (list_min(all_years) = member_year) AS new_members,
       count(*) FILTER (list_contains(all_years, member_year - 1)) AS renewed,
       members - new_members - renewed AS returned,
       (SELECT count(*) FROM member_years earlier
        WHERE earlier.member_year = calendar.member_year - 1
          AND NOT list_contains(earlier.all_years, calendar.member_year)) AS lapsed
FROM calendar LEFT JOIN member_years USING (member_year) GROUP BY member_year
