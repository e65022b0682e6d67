-- uses: member_roster
SELECT * FROM member_roster WHERE lower(member_name) LIKE '%an_a%'
