WITH priced AS (
    FROM pizza_names
    LEFT JOIN (VALUES ('Meatlovers', 12), ('Vegetarian', 10)) AS tariff(pizza_name, price) USING (pizza_name)
)
SELECT (sum(price) + sum(len([p FOR p IN split(coalesce(extras, ''), ',') IF p SIMILAR TO ' *[0-9]{1,18} *'])))::DOUBLE
    AS total_revenue
FROM order_lines SEMI JOIN (FROM deliveries WHERE cancellation IS NULL) USING (order_id)
LEFT JOIN priced USING (pizza_id)
