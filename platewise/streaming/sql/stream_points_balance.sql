SELECT customer_id, count(*) AS units,
    sum(coalesce(price, 0)
        * CASE WHEN product_name = 'sushi' OR order_date - join_date BETWEEN 0 AND 6 THEN 20 ELSE 10 END)::DOUBLE
        AS balance,
    max(order_date) AS last_visit
FROM purchases LEFT JOIN menu USING (product_id) LEFT JOIN members USING (customer_id)
WHERE customer_id IS NOT NULL
GROUP BY ALL
