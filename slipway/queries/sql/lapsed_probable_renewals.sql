-- uses: folded_orders, lapsed_members_report
WITH named AS (
    SELECT report_year, member.email, member.membership_type, billing_address.postal_code,
           lower(trim(member.name, ' ')) AS name
    FROM folded_orders
    WHERE member.email <> '' AND billing_address.first_name <> ''
      AND billing_address.last_name <> '' AND billing_address.postal_code <> ''
), pairs AS (
    SELECT earlier.email AS lapsed_email, later.email AS current_email,
           regexp_extract_all(earlier.name, '(?s).') AS a, regexp_extract_all(later.name, '(?s).') AS b,
           list_distinct(a || b) AS alphabet
    FROM named AS earlier JOIN named AS later USING (postal_code)
    WHERE earlier.report_year IN (2020, 2021) AND earlier.membership_type IS NOT NULL
      AND earlier.email IN (SELECT email FROM lapsed_members_report) AND later.report_year = 2022
)
-- levenshtein counts bytes, so each code point is first given a one-byte stand-in.
SELECT lapsed_email, current_email,
       min(levenshtein(array_to_string([chr(list_position(alphabet, c)) FOR c IN a], ''),
                       array_to_string([chr(list_position(alphabet, c)) FOR c IN b], ''))) AS distance
FROM pairs GROUP BY lapsed_email, current_email HAVING distance <= 2
