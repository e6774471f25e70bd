WITH waits AS (
    SELECT DISTINCT order_id, order_time, runner_id, date_diff('minute', order_time, pickup_time) AS wait
    FROM order_lines JOIN deliveries USING (order_id) WHERE cancellation IS NULL
)
SELECT runner_id,
    (sign(sum(wait)) * ((2 * abs(sum(wait)) + count(wait)) // (2 * nullif(count(wait), 0))))::BIGINT
        AS avg_time_needed_for_pickup_min
FROM waits GROUP BY ALL ORDER BY runner_id NULLS LAST
