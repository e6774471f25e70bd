SELECT customer_id, if(coalesce(exclusions, extras) IS NULL, 'No Changes', 'At least 1 change') AS change_on_pizza,
    count(*) AS count_pizza_delivered
FROM order_lines SEMI JOIN (FROM deliveries WHERE cancellation IS NULL) USING (order_id)
GROUP BY ALL
ORDER BY customer_id NULLS LAST, change_on_pizza
