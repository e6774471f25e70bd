SELECT count(*) AS count_pizza_order FROM order_lines
