WITH sales AS (
    SELECT *, 1 AS unit FROM purchases LEFT JOIN menu USING (product_id) WHERE customer_id IS NOT NULL
), favourites AS (
    SELECT customer_id, first(product_id ORDER BY bought DESC, product_id) AS favourite
    FROM (SELECT customer_id, product_id, count(*) AS bought FROM sales WHERE product_name IS NOT NULL GROUP BY ALL)
    GROUP BY ALL
)
SELECT customer_id, join_date, count(unit) AS units, count(*) FILTER (order_date >= join_date) AS member_units,
    count(DISTINCT order_date) AS visit_days, min(order_date) AS first_visit, max(order_date) AS last_visit,
    coalesce(sum(price), 0)::DOUBLE AS total_amount,
    coalesce(sum(price * if(product_name = 'sushi', 20, 10)), 0)::DOUBLE AS total_point,
    favourite AS favourite_product_id
FROM sales FULL JOIN members USING (customer_id) LEFT JOIN favourites USING (customer_id)
GROUP BY ALL
