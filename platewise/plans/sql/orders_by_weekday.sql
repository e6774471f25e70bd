SELECT day_name, count(*) AS count_order
FROM (
    SELECT DISTINCT order_id, strftime(order_time, '%w') AS n, strftime(order_time, '%a') AS day_name FROM order_lines
)
GROUP BY n, day_name
ORDER BY n NULLS LAST
