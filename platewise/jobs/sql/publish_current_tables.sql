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
), typed_orders AS (
    SELECT DISTINCT message_id, order_id, customer_id, pizza_id,
        CASE WHEN order_time SIMILAR TO ' *\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d *'
            THEN try_cast(trim(order_time, ' ') AS TIMESTAMP) END AS order_time,
        CASE WHEN exclusions SIMILAR TO ' *\d{1,18}( *, *\d{1,18})* *'
            THEN array_to_string(split(exclusions, ',')::BIGINT[], ', ') END AS exclusions,
        CASE WHEN extras SIMILAR TO ' *\d{1,18}( *, *\d{1,18})* *'
            THEN array_to_string(split(extras, ',')::BIGINT[], ', ') END AS extras,
        lower(f.exclusions) NOT SIMILAR TO ' *(|null|nan|\d{1,18}( *, *\d{1,18})*) *'
            OR lower(f.extras) NOT SIMILAR TO ' *(|null|nan|\d{1,18}( *, *\d{1,18})*) *' AS bad_list
    FROM order_feed f
), order_messages AS (
    SELECT * EXCLUDE (bad_list),
        CASE WHEN order_id IS NULL THEN 'no_order' WHEN order_time IS NULL THEN 'bad_time'
            WHEN bad_list THEN 'bad_list' ELSE 'loaded' END AS status
    FROM typed_orders
), all_lines AS (
    FROM order_lines UNION ALL SELECT * EXCLUDE (message_id, status) FROM order_messages WHERE status = 'loaded'
), timed AS (
    SELECT 'order_lines' AS table_name, order_id, order_time AS moment FROM all_lines
    UNION ALL
    SELECT 'deliveries', order_id, pickup_time FROM merged
)
SELECT table_name, date_trunc('month', moment)::DATE AS month_start, count(*) AS row_count,
    count(DISTINCT order_id) AS order_count
FROM timed
GROUP BY ALL
