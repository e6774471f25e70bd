WITH sizes AS (
    SELECT count(pizza_id) AS pizzas
    FROM order_lines SEMI JOIN (FROM deliveries WHERE cancellation IS NULL) USING (order_id)
    GROUP BY order_id
)
SELECT max(pizzas) AS max_count_pizza_per_order FROM sizes
