WITH messages AS (
    SELECT DISTINCT message_id, order_id, pizza_id,
        CASE WHEN order_time SIMILAR TO ' *\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d *'
            THEN try_cast(trim(order_time, ' ') AS TIMESTAMP) END AS placed
    FROM order_feed WHERE order_id IS NOT NULL
)
SELECT date_trunc('hour', placed) AS hour_start, count(pizza_id) AS count_pizza, count(DISTINCT order_id) AS count_order
FROM messages WHERE placed IS NOT NULL
GROUP BY ALL
