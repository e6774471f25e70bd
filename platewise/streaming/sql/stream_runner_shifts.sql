WITH marked AS (
    SELECT *,
        pickup_time > lag(pickup_time) OVER (PARTITION BY runner_id ORDER BY pickup_time) + INTERVAL 120 MINUTE
            AS rested
    FROM deliveries WHERE runner_id IS NOT NULL AND pickup_time IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (rested) OVER (PARTITION BY runner_id ORDER BY pickup_time) AS shift FROM marked
)
SELECT runner_id, min(pickup_time) AS first_pickup, max(pickup_time) AS last_pickup, count(*) AS pickups,
    coalesce(sum(distance), 0)::DOUBLE AS total_km
FROM numbered
GROUP BY runner_id, shift
