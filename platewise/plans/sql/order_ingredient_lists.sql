WITH numbered AS MATERIALIZED (
    SELECT *, row_number() OVER () AS line FROM order_lines
), parsed AS (
    SELECT line,
        [p::BIGINT FOR p IN split(coalesce(toppings, ''), ',') IF p SIMILAR TO ' *[0-9]{1,18} *'] AS base,
        [p::BIGINT FOR p IN split(coalesce(extras, ''), ',') IF p SIMILAR TO ' *[0-9]{1,18} *'] AS plus,
        [p::BIGINT FOR p IN split(coalesce(exclusions, ''), ',') IF p SIMILAR TO ' *[0-9]{1,18} *'] AS minus
    FROM numbered JOIN pizza_recipes USING (pizza_id)
), amounts AS (
    SELECT line, topping_id, topping_name, len([id FOR id IN base IF id = topping_id]) AS standard,
        standard + list_contains(plus, topping_id)::INT - list_contains(minus, topping_id)::INT AS wanted
    FROM (SELECT *, unnest(list_distinct(base || plus)) AS topping_id FROM parsed)
    JOIN pizza_toppings USING (topping_id)
), texts AS (
    SELECT line,
        string_agg(repeat(topping_name || ', ', standard - 1) || topping_name, ', ' ORDER BY topping_name, topping_id)
            FILTER (standard > 0) AS plain,
        string_agg(if(wanted > 1, wanted || 'x', '') || topping_name, ', ' ORDER BY topping_name, topping_id)
            FILTER (wanted > 0) AS changed
    FROM amounts GROUP BY ALL
)
SELECT numbered.* EXCLUDE (line),
    pizza_name || ': ' || if(coalesce(exclusions, extras) IS NULL OR changed IS NULL, plain, changed) AS ingredient_list
FROM numbered JOIN texts USING (line) JOIN pizza_names USING (pizza_id)
WHERE plain IS NOT NULL
