-- A rate rounds to less than 100.00 exactly when more than one order in 20,000 is cancelled.
WITH flagged AS (
    FROM deliveries WHERE runner_id IS NOT NULL
    WINDOW runner AS (PARTITION BY runner_id)
    QUALIFY 20000 * count(cancellation) OVER runner > count(*) OVER runner
)
SELECT runner_id, order_id, cancellation, rank() OVER pickups AS number_of_cancellation
FROM flagged WHERE cancellation IS NOT NULL
WINDOW pickups AS (PARTITION BY runner_id ORDER BY pickup_time NULLS LAST)
