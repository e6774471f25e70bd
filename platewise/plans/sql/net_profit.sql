WITH priced AS (
    FROM pizza_names
    LEFT JOIN (VALUES ('Meatlovers', 12), ('Vegetarian', 10)) AS tariff(pizza_name, price) USING (pizza_name)
), sold AS (
    FROM order_lines JOIN priced USING (pizza_id) JOIN deliveries USING (order_id) WHERE cancellation IS NULL
)
SELECT ((SELECT sum(price) FROM sold) - 0.30 * sum(distance))::DOUBLE AS net_profit
FROM (SELECT DISTINCT order_id, distance FROM sold)
