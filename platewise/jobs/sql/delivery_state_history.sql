WITH messages AS (
    SELECT sent_at AS valid_from, order_id, runner_id,
        CASE WHEN pickup_time SIMILAR TO ' *\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d *'
            THEN try_cast(trim(pickup_time, ' ') AS TIMESTAMP) END AS pickup_time,
        try_cast(regexp_extract(lower(distance), '^ *(\d{1,5}(\.\d)?) *(km)? *$', 1) AS DECIMAL(6, 1)) AS distance,
        try_cast(regexp_extract(lower(duration), '^ *(\d{1,5}) *(min|mins|minute|minutes)? *$', 1) AS BIGINT)
            AS duration,
        CASE WHEN lower(trim(cancellation, ' ')) NOT IN ('', 'null', 'nan') THEN trim(cancellation, ' ') END
            AS cancellation
    FROM delivery_feed WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id, sent_at ORDER BY message_id DESC) = 1
), states AS (
    SELECT *, struct_pack(runner_id, pickup_time, distance, duration, cancellation) AS state
    FROM (FROM messages UNION ALL SELECT NULL, * FROM deliveries)
), changes AS (
    FROM states QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY order_id ORDER BY valid_from NULLS FIRST)
)
SELECT order_id, row_number() OVER in_turn AS version, valid_from, lead(valid_from) OVER in_turn AS valid_to,
    runner_id, pickup_time, distance::DOUBLE AS distance, duration, cancellation
FROM changes
WINDOW in_turn AS (PARTITION BY order_id ORDER BY valid_from NULLS FIRST)
