WITH trips AS (
    SELECT pickup_time AS departs, pickup_time + to_minutes(duration) AS arrives
    FROM deliveries WHERE cancellation IS NULL AND pickup_time IS NOT NULL AND duration > 0
), daily_parts AS (
    SELECT *, unnest(range(date_trunc('day', departs)::TIMESTAMP, arrives, INTERVAL 1 DAY)) AS midnight FROM trips
), moves AS (
    SELECT midnight, greatest(departs, midnight) AS instant, 1 AS step FROM daily_parts
    UNION ALL
    SELECT midnight, arrives, -1 FROM daily_parts
), levels AS (
    SELECT midnight, instant, sum(step) OVER (PARTITION BY midnight ORDER BY instant) AS on_road FROM moves
)
SELECT midnight::DATE AS trip_date, max(on_road)::BIGINT AS peak_deliveries,
    first(instant ORDER BY on_road DESC, instant) AS peak_time
FROM levels GROUP BY ALL
