SELECT customer_id, sum(price * if(product_name = 'sushi', 20, 10))::DOUBLE AS total_point
FROM purchases LEFT JOIN menu USING (product_id)
GROUP BY ALL
