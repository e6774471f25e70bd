SELECT count(customer_id) AS count_distinct_customers FROM (SELECT DISTINCT customer_id FROM order_lines)
