SELECT
    customer_id, order_date, product_name, price::DOUBLE AS price,
    if(order_date >= join_date, 'Y', 'N') AS member,
    if(order_date >= join_date, rank() OVER alike, NULL) AS ranking
FROM purchases LEFT JOIN menu USING (product_id) LEFT JOIN members USING (customer_id)
WINDOW alike AS (PARTITION BY customer_id, order_date >= join_date ORDER BY order_date)
