-- uses: member_years
WITH moves AS (
    SELECT this.member_year AS from_year, this.plan AS from_plan,
           coalesce(following.plan, 'Lapsed') AS to_plan, count(*) AS members
    FROM member_years this
    LEFT JOIN member_years following
        ON following.email = this.email AND following.member_year = this.member_year + 1
    WHERE this.member_year < (SELECT max(member_year) FROM member_years) GROUP BY ALL
)
SELECT *, members / sum(members) OVER (PARTITION BY from_year, from_plan) AS share FROM moves
