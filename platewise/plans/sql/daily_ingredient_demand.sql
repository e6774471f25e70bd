WITH parsed AS (
    SELECT order_time::DATE AS order_date,
        [p::BIGINT FOR p IN split(coalesce(toppings, ''), ',') IF p SIMILAR TO ' *[0-9]{1,18} *'] AS base,
        [p::BIGINT FOR p IN split(coalesce(extras, ''), ',') IF p SIMILAR TO ' *[0-9]{1,18} *'] AS plus,
        [p::BIGINT FOR p IN split(coalesce(exclusions, ''), ',') IF p SIMILAR TO ' *[0-9]{1,18} *'] AS minus
    FROM order_lines SEMI JOIN (FROM deliveries WHERE cancellation IS NULL) USING (order_id)
    JOIN pizza_recipes USING (pizza_id) WHERE order_time IS NOT NULL
), moves AS (
    SELECT order_date, unnest(base || plus) AS topping_id, 1 AS step FROM parsed
    UNION ALL
    SELECT order_date, unnest(minus), -1 FROM parsed
), calendar AS (
    SELECT unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY))::DATE AS order_date FROM parsed
), grid AS (
    SELECT order_date, unnest((SELECT list(topping_id) FROM pizza_toppings)) AS topping_id FROM calendar
), daily AS (
    SELECT order_date, topping_id, coalesce(sum(step), 0)::BIGINT AS quantity
    FROM grid LEFT JOIN moves USING (order_date, topping_id) GROUP BY ALL
)
SELECT *, (sum(quantity) OVER last_week)::BIGINT AS quantity_7d
FROM daily
WINDOW last_week AS (PARTITION BY topping_id ORDER BY order_date RANGE INTERVAL 6 DAY PRECEDING)
