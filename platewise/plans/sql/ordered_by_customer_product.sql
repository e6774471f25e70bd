SELECT customer_id, pizza_name, count(*) AS count_pizza_ordered
FROM order_lines JOIN pizza_names USING (pizza_id)
GROUP BY ALL
ORDER BY customer_id NULLS LAST, pizza_name
