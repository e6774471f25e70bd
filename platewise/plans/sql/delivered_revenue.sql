SELECT sum(price)::DOUBLE AS total_revenue
FROM order_lines SEMI JOIN (FROM deliveries WHERE cancellation IS NULL) USING (order_id)
JOIN pizza_names USING (pizza_id)
JOIN (VALUES ('Meatlovers', 12), ('Vegetarian', 10)) AS tariff(pizza_name, price) USING (pizza_name)
