WITH units AS (
    SELECT customer_id, order_date,
        coalesce(price, 0)
            * CASE WHEN product_name = 'sushi' OR order_date - join_date BETWEEN 0 AND 6 THEN 20 ELSE 10 END AS points
    FROM purchases LEFT JOIN menu USING (product_id) LEFT JOIN members USING (customer_id)
    WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
)
SELECT customer_id, order_date, sum(points)::DOUBLE AS points_earned,
    (sum(sum(points)) OVER (PARTITION BY customer_id ORDER BY order_date))::DOUBLE AS balance
FROM units
GROUP BY customer_id, order_date
