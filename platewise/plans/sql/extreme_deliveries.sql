SELECT order_id, runner_id, distance::DOUBLE AS distance, duration::BIGINT AS duration,
    rank() OVER pickups AS number_of_pickup
FROM deliveries
WINDOW pickups AS (PARTITION BY runner_id ORDER BY pickup_time NULLS LAST)
QUALIFY duration IN (min(duration) OVER (), max(duration) OVER ())
