WITH weeks AS (
    SELECT runner_id, time_bucket(INTERVAL 7 DAY, pickup_time::DATE, DATE '2021-01-01') AS week_start,
        count(*) AS trips, sum(distance) AS km
    FROM deliveries
    WHERE cancellation IS NULL AND COLUMNS(['runner_id', 'pickup_time', 'distance']) IS NOT NULL
    GROUP BY ALL
)
SELECT runner_id, week_start, trips, km::DOUBLE AS total_km, (0.30 * km)::DOUBLE AS pay,
    (0.30 * sum(km) OVER (PARTITION BY runner_id ORDER BY week_start))::DOUBLE AS pay_to_date
FROM weeks
