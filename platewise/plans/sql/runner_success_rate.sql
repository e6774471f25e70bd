SELECT runner_id,
    (20000 * count(*) FILTER (cancellation IS NULL) + count(*)) // (2 * count(*)) / 100
        AS successful_delivery_percentage
FROM deliveries GROUP BY ALL
