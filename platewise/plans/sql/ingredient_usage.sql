WITH parsed AS (
    SELECT *,
        [p::BIGINT FOR p IN split(coalesce(toppings, ''), ',') IF p SIMILAR TO ' *[0-9]{1,18} *'] AS base,
        [p::BIGINT FOR p IN split(coalesce(extras, ''), ',') IF p SIMILAR TO ' *[0-9]{1,18} *'] AS plus,
        [p::BIGINT FOR p IN split(coalesce(exclusions, ''), ',') IF p SIMILAR TO ' *[0-9]{1,18} *'] AS minus
    FROM order_lines SEMI JOIN (FROM deliveries WHERE cancellation IS NULL) USING (order_id)
    JOIN pizza_recipes USING (pizza_id)
), moves AS (
    SELECT unnest(base || plus) AS topping_id, 1 AS step FROM parsed
    UNION ALL
    SELECT unnest(minus), -1 FROM parsed
)
SELECT topping_name, sum(step)::BIGINT AS total_qty
FROM moves JOIN pizza_toppings USING (topping_id)
GROUP BY topping_id, topping_name
ORDER BY total_qty DESC
