WITH parsed AS (
    SELECT pizza_id,
        [p::BIGINT FOR p IN split(coalesce(toppings, ''), ',') IF p SIMILAR TO ' *[0-9]{1,18} *'] AS ids
    FROM pizza_recipes
), items AS (
    SELECT pizza_id, unnest(ids) AS topping_id, generate_subscripts(ids, 1) AS place FROM parsed
)
SELECT pizza_name, string_agg(topping_name, ', ' ORDER BY pizza_id, place) AS name_list_of_ingredient
FROM items JOIN pizza_names USING (pizza_id) JOIN pizza_toppings USING (topping_id)
GROUP BY ALL
