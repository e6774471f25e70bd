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
), sides AS (
    SELECT 'paid' AS side, * FROM deliveries UNION ALL SELECT 'due', * EXCLUDE (outcome) FROM merged
), booked AS (
    SELECT order_id, runner_id, time_bucket(INTERVAL 7 DAY, pickup_time::DATE, DATE '2021-01-01') AS week_start,
        sum(if(side = 'paid', 0.30 * distance, 0)) AS old_pay, sum(if(side = 'due', 0.30 * distance, 0)) AS new_pay
    FROM sides
    WHERE cancellation IS NULL AND COLUMNS(['runner_id', 'pickup_time', 'distance']) IS NOT NULL
    GROUP BY ALL
)
SELECT order_id, runner_id, week_start, old_pay::DOUBLE AS paid, new_pay::DOUBLE AS due,
    (new_pay - old_pay)::DOUBLE AS adjustment
FROM booked
WHERE old_pay <> new_pay
