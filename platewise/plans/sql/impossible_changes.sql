WITH parsed AS (
    SELECT pizza_id,
        [p::BIGINT FOR p IN split(coalesce(toppings, ''), ',') IF p SIMILAR TO ' *[0-9]{1,18} *'] AS base,
        [p::BIGINT FOR p IN split(coalesce(extras, ''), ',') IF p SIMILAR TO ' *[0-9]{1,18} *'] AS plus,
        [p::BIGINT FOR p IN split(coalesce(exclusions, ''), ',') IF p SIMILAR TO ' *[0-9]{1,18} *'] AS minus
    FROM order_lines JOIN pizza_recipes USING (pizza_id)
)
SELECT pizza_id, count(*) AS changed_pizzas,
    count(*) FILTER (NOT list_has_all(base, minus)) AS not_in_recipe,
    count(*) FILTER (list_has_any(plus, minus)) AS contradictory,
    count(*) FILTER (NOT list_has_all((SELECT list(topping_id) FROM pizza_toppings), plus || minus)) AS unknown_topping
FROM parsed WHERE len(plus || minus) > 0
GROUP BY ALL
