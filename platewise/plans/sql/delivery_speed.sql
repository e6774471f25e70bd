SELECT rank() OVER pickups AS number_of_pickup, runner_id, distance::DOUBLE AS distance, duration::BIGINT AS duration,
    sign(distance * duration) * ((1200 * abs(distance * 10)::BIGINT + abs(duration::BIGINT))
        // (2 * abs(nullif(duration::BIGINT, 0)))) / 100 AS speed_km_per_hour
FROM deliveries WHERE cancellation IS NULL
WINDOW pickups AS (PARTITION BY runner_id ORDER BY pickup_time NULLS LAST)
ORDER BY runner_id NULLS LAST, pickup_time NULLS LAST
