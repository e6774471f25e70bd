SELECT 'purchase_incomplete' AS check_name, count(*) AS failed
FROM purchases WHERE customer_id IS NULL OR order_date IS NULL OR product_id IS NULL
UNION ALL SELECT 'purchase_off_menu', count(product_id) FROM purchases ANTI JOIN menu USING (product_id)
UNION ALL SELECT 'line_unnamed', count(pizza_id) FROM order_lines ANTI JOIN pizza_names USING (pizza_id)
UNION ALL SELECT 'line_without_recipe', count(pizza_id) FROM order_lines ANTI JOIN pizza_recipes USING (pizza_id)
UNION ALL SELECT 'line_without_delivery', count(*) FROM order_lines ANTI JOIN deliveries USING (order_id)
UNION ALL SELECT 'line_bad_list', count(*)
FROM order_lines WHERE exclusions NOT SIMILAR TO '[0-9]+(, [0-9]+)*' OR extras NOT SIMILAR TO '[0-9]+(, [0-9]+)*'
UNION ALL SELECT 'order_conflict', count(*)
FROM (
    SELECT order_id FROM order_lines GROUP BY ALL
    HAVING count(DISTINCT customer_id) > 1 OR count(DISTINCT order_time) > 1
)
UNION ALL SELECT 'delivery_without_lines', count(*) FROM deliveries ANTI JOIN order_lines USING (order_id)
UNION ALL SELECT 'delivery_unknown_runner', count(runner_id) FROM deliveries ANTI JOIN runners USING (runner_id)
UNION ALL SELECT 'delivered_incomplete', count(*)
FROM deliveries WHERE cancellation IS NULL AND (pickup_time IS NULL OR distance IS NULL OR duration IS NULL)
UNION ALL SELECT 'pickup_before_order', count(*)
FROM deliveries d WHERE pickup_time < (SELECT min(order_time) FROM order_lines l WHERE l.order_id = d.order_id)
