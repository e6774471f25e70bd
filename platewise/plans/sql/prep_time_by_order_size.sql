WITH waits AS (
    SELECT order_id, order_time, date_diff('second', order_time, pickup_time) AS wait, count(pizza_id) AS size
    FROM order_lines JOIN deliveries USING (order_id) WHERE cancellation IS NULL
    GROUP BY ALL
)
SELECT size AS number_of_pizza_per_order,
    sign(sum(wait)) * ((200 * abs(sum(wait)) + count(wait)) // (2 * nullif(count(wait), 0))) / 100
        AS avg_time_needed_for_pickup_second
FROM waits GROUP BY ALL
