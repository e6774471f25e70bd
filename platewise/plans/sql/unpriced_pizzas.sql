SELECT pizza_id, pizza_name, count(*) AS pizzas
FROM order_lines SEMI JOIN (FROM deliveries WHERE cancellation IS NULL) USING (order_id)
LEFT JOIN pizza_names USING (pizza_id)
WHERE pizza_name IS NULL OR pizza_name NOT IN ('Meatlovers', 'Vegetarian')
GROUP BY ALL
