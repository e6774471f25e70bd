SELECT customer_id, order_id, runner_id, ratings::BIGINT AS ratings, order_time, pickup_time,
    date_diff('minute', order_time, pickup_time) AS time_between_order_and_pickup,
    duration::BIGINT AS delivery_duration,
    sign(distance * duration) * ((1200 * abs(distance * 10)::BIGINT + abs(duration::BIGINT))
        // (2 * abs(nullif(duration::BIGINT, 0)))) / 100 AS avg_speed_km_per_hr,
    pizzas AS total_no_of_pizza_per_order
FROM (SELECT order_id, customer_id, order_time, count(*) AS pizzas FROM order_lines GROUP BY ALL)
JOIN deliveries USING (order_id) JOIN runner_ratings USING (order_id)
ORDER BY order_id
