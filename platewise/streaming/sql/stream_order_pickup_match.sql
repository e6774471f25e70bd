WITH order_times AS (
    SELECT order_id,
        CASE WHEN order_time SIMILAR TO ' *\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d *'
            THEN try_cast(trim(order_time, ' ') AS TIMESTAMP) END AS placed
    FROM order_feed WHERE order_id IS NOT NULL
), pickups AS (
    SELECT order_id,
        CASE WHEN pickup_time SIMILAR TO ' *\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d *'
            THEN try_cast(trim(pickup_time, ' ') AS TIMESTAMP) END AS collected
    FROM delivery_feed
), matched AS (
    SELECT o.order_id, order_time, if(collected <= order_time + INTERVAL 60 MINUTE, collected, NULL) AS pickup_time
    FROM (SELECT order_id, min(placed) AS order_time FROM order_times WHERE placed IS NOT NULL GROUP BY ALL) o
    ASOF LEFT JOIN pickups p ON o.order_id = p.order_id AND order_time <= collected
)
SELECT *, date_diff('second', order_time, pickup_time) AS wait_seconds FROM matched
