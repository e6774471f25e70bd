WITH parsed AS (
    SELECT order_id, pizza_id,
        [p::BIGINT FOR p IN split(coalesce(extras, ''), ',') IF p SIMILAR TO ' *[0-9]{1,18} *'] AS plus,
        [p::BIGINT FOR p IN split(coalesce(exclusions, ''), ',') IF p SIMILAR TO ' *[0-9]{1,18} *'] AS minus
    FROM order_lines
), lists AS (
    SELECT order_id, pizza_id, unnest(['exclusion', 'extra']) AS change_type, unnest([minus, plus]) AS ids FROM parsed
), items AS (
    SELECT * EXCLUDE (ids), generate_subscripts(ids, 1) AS list_position, unnest(ids) AS topping_id FROM lists
)
FROM items LEFT JOIN pizza_toppings USING (topping_id)
