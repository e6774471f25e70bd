WITH arrived AS (
    FROM deliveries WHERE cancellation IS NULL
), trips AS (
    SELECT runner_id, count(*) AS delivered, sum(distance) AS km, median(duration::DOUBLE) AS median_duration,
        60 * (sum(distance) FILTER (duration > 0))::DOUBLE
            / sum(duration) FILTER (duration > 0 AND distance IS NOT NULL) AS speed_km_per_hour
    FROM arrived GROUP BY ALL
), scores AS (
    SELECT runner_id, avg(ratings) AS mean_rating
    FROM arrived JOIN runner_ratings USING (order_id) WHERE ratings BETWEEN 1 AND 5 GROUP BY ALL
), active AS (
    SELECT runner_id, count(cancellation) AS cancelled FROM deliveries WHERE runner_id IS NOT NULL GROUP BY ALL
)
SELECT runner_id, registration_date, coalesce(delivered, 0) AS delivered, coalesce(cancelled, 0) AS cancelled,
    coalesce(km, 0)::DOUBLE AS total_km, speed_km_per_hour, median_duration, mean_rating
FROM runners FULL JOIN active USING (runner_id) LEFT JOIN trips USING (runner_id) LEFT JOIN scores USING (runner_id)
