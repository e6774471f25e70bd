SELECT r.order_id, r.ratings::BIGINT AS ratings, copies,
    CASE
        WHEN r.order_id IS NULL OR r.ratings IS NULL THEN 'incomplete'
        WHEN r.ratings NOT BETWEEN 1 AND 5 THEN 'out_of_range'
        WHEN d.order_id IS NULL THEN 'unknown_order'
        WHEN d.cancellation IS NOT NULL THEN 'cancelled_order'
        WHEN EXISTS (
            FROM runner_ratings o WHERE o.order_id = r.order_id AND o.ratings BETWEEN 1 AND 5 AND o.ratings <> r.ratings
        ) THEN 'conflict'
        ELSE 'accepted'
    END AS status
FROM (SELECT order_id, ratings, count(*) AS copies FROM runner_ratings GROUP BY ALL) r
LEFT JOIN deliveries d ON d.order_id = r.order_id
