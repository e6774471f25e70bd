SELECT hour(order_time) AS order_hour, count(pizza_id) AS count_pizza
FROM order_lines GROUP BY ALL ORDER BY order_hour NULLS LAST
