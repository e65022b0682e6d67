WITH baskets AS (
    SELECT DISTINCT order_number, regexp_replace(lower(trim(product_name, ' ')), '^\d{4} ', '') AS item
    FROM order_lines WHERE item <> ''
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY item) AS baskets FROM baskets
), pairs AS (
    SELECT a.item AS product_a, b.item AS product_b, count(*) AS together, a.baskets AS baskets_a,
           b.baskets AS baskets_b
    FROM counted a JOIN counted b ON a.order_number = b.order_number AND a.item < b.item
    GROUP BY ALL HAVING together >= 2
)
SELECT *, together * (SELECT count(DISTINCT order_number) FROM baskets) / (baskets_a * baskets_b) AS lift
FROM pairs
