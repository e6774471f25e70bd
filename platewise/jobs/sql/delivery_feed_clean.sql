WITH typed AS (
    SELECT DISTINCT message_id, sent_at, order_id, runner_id,
        CASE WHEN pickup_time SIMILAR TO ' *\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d *'
            THEN try_cast(trim(pickup_time, ' ') AS TIMESTAMP) END AS pickup_time,
        try_cast(regexp_extract(lower(distance), '^ *(\d{1,5}(\.\d)?) *(km)? *$', 1) AS DECIMAL(6, 1)) AS distance,
        try_cast(regexp_extract(lower(duration), '^ *(\d{1,5}) *(min|mins|minute|minutes)? *$', 1) AS BIGINT)
            AS duration,
        CASE WHEN lower(trim(cancellation, ' ')) NOT IN ('', 'null', 'nan') THEN trim(cancellation, ' ') END
            AS cancellation,
        len([t FOR t IN [f.pickup_time, f.distance, f.duration] IF lower(trim(t, ' ')) NOT IN ('', 'null', 'nan')])
            AS written
    FROM delivery_feed f
)
SELECT * EXCLUDE (written) REPLACE (distance::DOUBLE AS distance),
    written - (pickup_time IS NOT NULL)::INT - (distance IS NOT NULL)::INT - (duration IS NOT NULL)::INT
        AS unreadable_fields
FROM typed
