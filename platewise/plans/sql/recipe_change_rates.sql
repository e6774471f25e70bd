WITH parsed AS (
    SELECT pizza_id, count(*) OVER (PARTITION BY pizza_id) AS pizzas,
        [p::BIGINT FOR p IN split(coalesce(toppings, ''), ',') IF p SIMILAR TO ' *[0-9]{1,18} *'] AS base,
        [p::BIGINT FOR p IN split(coalesce(extras, ''), ',') IF p SIMILAR TO ' *[0-9]{1,18} *'] AS plus,
        [p::BIGINT FOR p IN split(coalesce(exclusions, ''), ',') IF p SIMILAR TO ' *[0-9]{1,18} *'] AS minus
    FROM order_lines JOIN pizza_recipes USING (pizza_id)
), counted AS (
    SELECT pizza_id, topping_id, list_contains(base, topping_id) AS in_recipe, pizzas,
        count(*) FILTER (list_contains(minus, topping_id)) AS excluded_count,
        count(*) FILTER (list_contains(plus, topping_id)) AS added_count
    FROM (SELECT *, unnest(list_distinct(base || plus || minus)) AS topping_id FROM parsed)
    SEMI JOIN pizza_toppings USING (topping_id)
    GROUP BY ALL
)
SELECT *, excluded_count / pizzas AS excluded_share, added_count / pizzas AS added_share FROM counted
