WITH states AS (
    FROM delivery_feed WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY sent_at DESC, message_id DESC) = 1
), counted AS (
    SELECT runner_id, count(*) AS order_count,
        count(*) FILTER (lower(trim(cancellation, ' ')) NOT IN ('', 'null', 'nan')) AS cancelled
    FROM states GROUP BY ALL
)
SELECT *, (20000 * (order_count - cancelled) + order_count) // (2 * order_count) / 100 AS successful_delivery_percentage
FROM counted
