WITH trips AS (
    SELECT runner_id, distance::DOUBLE * 60 / duration AS speed,
        rank() OVER (PARTITION BY runner_id ORDER BY pickup_time) AS n
    FROM deliveries
    WHERE cancellation IS NULL AND duration > 0 AND COLUMNS(['runner_id', 'pickup_time', 'distance']) IS NOT NULL
)
SELECT runner_id, count(*) AS trips, avg(speed) AS mean_speed,
    CASE WHEN max(n) > 1 THEN regr_slope(speed, n) END AS speed_change_per_trip
FROM trips GROUP BY ALL
