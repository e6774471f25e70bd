WITH trips AS (
    SELECT DISTINCT order_id, customer_id, (distance * 100)::BIGINT AS hundredths
    FROM order_lines JOIN deliveries USING (order_id) WHERE cancellation IS NULL
), totals AS (
    SELECT customer_id, sum(hundredths) AS total, count(hundredths) AS n FROM trips GROUP BY ALL
)
SELECT customer_id, sign(total) * ((2 * abs(total) + n) // (2 * nullif(n, 0))) / 100 AS avg_distance_per_customer
FROM totals
