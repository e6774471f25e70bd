WITH typed_orders AS (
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
), latest AS (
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
), lines AS (
    SELECT unnest(['before', 'after']) AS stage, * FROM order_lines
    UNION ALL
    SELECT 'after', * EXCLUDE (message_id, status) FROM order_messages WHERE status = 'loaded'
), trips AS (
    SELECT 'before' AS stage, order_id, distance FROM deliveries WHERE cancellation IS NULL
    UNION ALL
    SELECT 'after', order_id, distance FROM merged WHERE cancellation IS NULL
), sold AS (
    SELECT stage, order_id, sum(price)::BIGINT AS takings, max(distance) FILTER (pizza_name IS NOT NULL) AS paid_km,
        sum(len([p FOR p IN split(coalesce(extras, ''), ',') IF p SIMILAR TO ' *[0-9]{1,18} *'])) AS fees
    FROM lines JOIN trips USING (stage, order_id) LEFT JOIN priced USING (pizza_id)
    GROUP BY ALL
)
SELECT stage,
    (SELECT count(*) FROM lines WHERE lines.stage = stages.stage) AS items_ordered,
    (SELECT count(DISTINCT customer_id) FROM lines WHERE lines.stage = stages.stage) AS distinct_customers,
    (SELECT count(*) FROM trips WHERE trips.stage = stages.stage) AS successful_deliveries,
    sum(takings)::DOUBLE AS delivered_revenue,
    (sum(takings) + sum(fees))::DOUBLE AS revenue_with_extras,
    (sum(takings)::BIGINT - 0.30 * sum(paid_km))::DOUBLE AS net_profit
FROM (VALUES ('before'), ('after')) AS stages(stage) LEFT JOIN sold USING (stage)
GROUP BY stage
