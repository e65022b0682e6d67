-- uses: folded_orders, winning_versions
WITH earlier AS (
    SELECT order_id, to_json(member) AS old_row
    FROM (SELECT * FROM folded_orders
          QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY modified_on DESC) = 1)
    WHERE report_year = 2024 AND member.membership_type IS NOT NULL
), later AS (
    SELECT order_id, to_json(member) AS new_row FROM winning_versions
    WHERE report_year = 2024 AND member.membership_type IS NOT NULL
)
SELECT order_id,
       CASE WHEN old_row IS NULL THEN 'added' WHEN new_row IS NULL THEN 'removed'
            ELSE 'changed' END AS change,
       coalesce(new_row, old_row) ->> 'order_number' AS order_number,
       coalesce(new_row, old_row) ->> 'email' AS email,
       CASE WHEN old_row <> new_row THEN array_to_string(list_sort(
           [name FOR name IN json_keys(old_row)
            IF (old_row ->> name) IS DISTINCT FROM (new_row ->> name)]), ',') END AS changed_columns
FROM earlier FULL JOIN later USING (order_id) WHERE old_row IS DISTINCT FROM new_row
