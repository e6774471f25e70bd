WITH priced AS (
    FROM pizza_names
    LEFT JOIN (VALUES ('Meatlovers', 12), ('Vegetarian', 10)) AS tariff(pizza_name, price) USING (pizza_name)
), sold AS (
    SELECT *, date_trunc('month', order_time)::DATE AS order_month
    FROM order_lines SEMI JOIN (FROM deliveries WHERE cancellation IS NULL) USING (order_id)
    JOIN priced USING (pizza_id) WHERE order_time IS NOT NULL
)
SELECT
    CASE WHEN order_month IS NULL THEN if(pizza_name IS NULL, 'total', 'pizza')
        ELSE if(pizza_name IS NULL, 'month', 'month_pizza') END AS grain,
    order_month, pizza_name, count(DISTINCT order_id) AS order_count, count(*) AS pizzas,
    coalesce(sum(price), 0)::DOUBLE AS pizza_revenue,
    sum(len([p FOR p IN split(coalesce(extras, ''), ',') IF p SIMILAR TO ' *[0-9]{1,18} *']))::DOUBLE AS extras_revenue
FROM sold
GROUP BY CUBE (order_month, pizza_name)
HAVING count(*) > 0
