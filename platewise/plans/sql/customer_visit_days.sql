SELECT customer_id, count(order_date) AS number_of_day
FROM (SELECT DISTINCT customer_id, order_date FROM purchases)
GROUP BY ALL
