SELECT runner_id, count(*) AS count_successful_delivery FROM deliveries WHERE cancellation IS NULL GROUP BY ALL
