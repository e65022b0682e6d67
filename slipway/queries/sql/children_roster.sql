-- uses: memberships_report
WITH children AS (
    SELECT *, unnest([1, 2, 3, 4, 5]) AS child_no,
           unnest([child1_name, child2_name, child3_name, child4_name, child5_name]) AS child_name,
           trim(unnest([child1_dob, child2_dob, child3_dob, child4_dob, child5_dob]), ' ') AS dob
    FROM memberships_report
), born AS (
    SELECT *, CASE
        WHEN regexp_full_match(dob, '\d\d?/\d\d?/\d{4}') THEN try_strptime(dob, '%m/%d/%Y')
        WHEN regexp_full_match(dob, '\d{4}-\d\d-\d\d') THEN try_strptime(dob, '%Y-%m-%d')
        WHEN regexp_full_match(dob, '[A-Z][a-z]+ \d\d?, \d{4}') THEN try_strptime(dob, '%B %d, %Y')
    END::DATE AS birth_date
    FROM children WHERE child_name <> ''
)
SELECT DISTINCT order_number, child_no, child_name, birth_date,
       CASE WHEN birth_date <= DATE '2023-07-01' THEN year(age(DATE '2023-07-01', birth_date)) END AS age,
       photo_ok, emergency_contact, emergency_phone
FROM born
