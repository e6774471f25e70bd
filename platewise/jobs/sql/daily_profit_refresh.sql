WITH latest AS (
    SELECT order_id, runner_id,
        CASE WHEN pickup_time SIMILAR TO ' *\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d *'
            THEN try_cast(trim(pickup_time, ' ') AS TIMESTAMP) END AS pickup_time,
        try_cast(regexp_extract(lower(distance), '^ *(\d{1,5}(\.\d)?) *(km)? *$', 1) AS DECIMAL(6, 1)) AS distance,
        try_cast(regexp_extract(lower(duration), '^ *(\d{1,5}) *(min|mins|minute|minutes)? *$', 1) AS BIGINT)
            AS duration,
        CASE WHEN lower(trim(cancellation, ' ')) NOT IN ('', 'null', 'nan') THEN trim(cancellation, ' ') END
            AS cancellation
    FROM delivery_feed WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY sent_at DESC, message_id DESC) = 1
), merged AS (
    SELECT *, 'kept' AS outcome FROM deliveries ANTI JOIN latest USING (order_id)
    UNION ALL
    SELECT *, if(order_id IN (SELECT order_id FROM deliveries), 'replaced', 'inserted') FROM latest
), priced AS (
    FROM pizza_names
    LEFT JOIN (VALUES ('Meatlovers', 12), ('Vegetarian', 10)) AS tariff(pizza_name, price) USING (pizza_name)
), placed AS (
    SELECT order_id, min(order_time)::DATE AS order_date, coalesce(sum(price), 0) AS takings
    FROM order_lines JOIN priced USING (pizza_id) GROUP BY ALL
)
SELECT order_date, count(*) AS order_count, sum(takings)::DOUBLE AS revenue,
    sum(0.30 * coalesce(distance, 0))::DOUBLE AS runner_pay,
    sum(takings::BIGINT - 0.30 * coalesce(distance, 0))::DOUBLE AS net_profit
FROM placed JOIN merged USING (order_id)
WHERE cancellation IS NULL AND order_date IS NOT NULL
GROUP BY ALL
