SELECT
    customer_id,
    sum(price * if(product_id = 2 OR order_date BETWEEN join_date AND join_date + 6, 20, 10))::DOUBLE AS jan_point
FROM purchases JOIN members USING (customer_id) LEFT JOIN menu USING (product_id)
WHERE month(order_date) = 1
GROUP BY ALL
