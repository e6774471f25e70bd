SELECT count(*) AS count_distinct_orders FROM (SELECT DISTINCT order_id FROM order_lines)
