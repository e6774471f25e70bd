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
)
FROM order_messages
