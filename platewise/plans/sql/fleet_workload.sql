WITH span AS (
    SELECT DATE '2021-01-01' AS first_day,
        (SELECT max(pickup_time)::DATE FROM deliveries WHERE cancellation IS NULL) AS last_pickup,
        greatest((SELECT max(registration_date) FROM runners), first_day) AS last_signup
), weeks AS (
    SELECT unnest(generate_series(first_day, greatest(last_signup, last_pickup), INTERVAL 7 DAY))::DATE AS week_start
    FROM span
), counted AS (
    SELECT week_start,
        (SELECT count(*) FROM runners WHERE registration_date <= week_start + 6) AS fleet_size,
        (
            SELECT count(*) FROM deliveries
            WHERE cancellation IS NULL AND pickup_time::DATE BETWEEN week_start - 21 AND week_start + 6
        ) AS trips
    FROM weeks
)
SELECT *, trips / nullif(fleet_size, 0) AS trips_per_runner FROM counted
