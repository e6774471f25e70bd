SELECT count(exclusions || extras) AS count_pizza_delivered_both_exclusions_and_extras
FROM order_lines SEMI JOIN (FROM deliveries WHERE cancellation IS NULL) USING (order_id)
