WITH priced AS (
    FROM pizza_names
    LEFT JOIN (VALUES ('Meatlovers', 12), ('Vegetarian', 10)) AS tariff(pizza_name, price) USING (pizza_name)
)
SELECT trim(cancellation, ' ') AS reason, count(DISTINCT order_id) AS order_count,
    count(DISTINCT order_id) FILTER (pickup_time IS NOT NULL) AS picked_up,
    count(order_lines.order_id) AS pizzas, coalesce(sum(price), 0)::DOUBLE AS lost_revenue
FROM deliveries LEFT JOIN order_lines USING (order_id) LEFT JOIN priced USING (pizza_id)
WHERE cancellation IS NOT NULL
GROUP BY ALL
