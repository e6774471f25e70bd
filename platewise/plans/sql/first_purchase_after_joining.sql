WITH nearest_visit AS (
    FROM purchases JOIN members USING (customer_id)
    WHERE order_date > join_date
    QUALIFY order_date = min(order_date) OVER (PARTITION BY customer_id)
)
SELECT customer_id, product_name FROM nearest_visit JOIN menu USING (product_id)
