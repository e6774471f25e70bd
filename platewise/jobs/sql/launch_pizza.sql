SELECT 'pizza_names' AS table_name, pizza_id, pizza_name AS entry FROM pizza_names
UNION ALL SELECT 'pizza_names', 3, 'Supreme'
UNION ALL SELECT 'pizza_recipes', pizza_id, toppings FROM pizza_recipes
UNION ALL SELECT 'pizza_recipes', 3, coalesce(string_agg(topping_id, ', ' ORDER BY topping_id), '') FROM pizza_toppings
