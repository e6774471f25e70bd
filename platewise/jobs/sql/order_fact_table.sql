WITH priced AS (
    FROM pizza_names
    LEFT JOIN (VALUES ('Meatlovers', 12), ('Vegetarian', 10)) AS tariff(pizza_name, price) USING (pizza_name)
), placed AS (
    SELECT order_id, min(customer_id) AS customer_id, min(order_time) AS order_time, count(*) AS pizzas,
        count(coalesce(exclusions, extras)) AS changed, sum(price) AS takings
    FROM order_lines LEFT JOIN priced USING (pizza_id) GROUP BY ALL
), trips AS (
    SELECT *, cancellation IS NULL AS arrived FROM deliveries
), scores AS (
    SELECT order_id, avg(ratings) AS mean_rating FROM runner_ratings WHERE ratings BETWEEN 1 AND 5 GROUP BY ALL
)
SELECT order_id, customer_id, order_time, coalesce(pizzas, 0) AS pizzas, coalesce(changed, 0) AS changed_pizzas,
    runner_id, CASE arrived WHEN true THEN 'delivered' WHEN false THEN 'cancelled' ELSE 'open' END AS status,
    date_diff('minute', order_time, pickup_time) AS wait_minutes,
    if(arrived, coalesce(takings, 0), 0)::DOUBLE AS revenue,
    if(arrived, 0.30 * coalesce(distance, 0), 0)::DOUBLE AS runner_pay,
    mean_rating
FROM placed FULL JOIN trips USING (order_id) LEFT JOIN scores USING (order_id)
