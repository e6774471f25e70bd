WITH waits AS (
    SELECT order_id, order_time, date_diff('second', order_time, pickup_time) AS wait, count(pizza_id) AS size
    FROM order_lines JOIN deliveries USING (order_id) WHERE cancellation IS NULL
    GROUP BY ALL
)
SELECT count(*) AS points,
    CASE WHEN count(DISTINCT size) > 1 AND count(DISTINCT wait) > 1 THEN corr(wait, size) END AS correlation,
    CASE WHEN count(DISTINCT size) > 1 THEN regr_slope(wait, size) END AS seconds_per_pizza,
    CASE WHEN count(DISTINCT size) > 1 THEN regr_intercept(wait, size) END AS base_seconds
FROM waits WHERE wait IS NOT NULL
