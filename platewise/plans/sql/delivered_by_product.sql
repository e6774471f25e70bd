SELECT pizza_name, count(*) AS count_pizza_delivered
FROM order_lines SEMI JOIN (FROM deliveries WHERE cancellation IS NULL) USING (order_id)
JOIN pizza_names USING (pizza_id)
GROUP BY ALL
