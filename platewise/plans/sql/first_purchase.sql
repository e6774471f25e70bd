WITH first_day AS (
    FROM purchases QUALIFY dense_rank() OVER (PARTITION BY customer_id ORDER BY order_date NULLS LAST) = 1
)
SELECT customer_id, arg_min(product_name, product_id) AS first_ordered_product
FROM first_day JOIN menu USING (product_id)
GROUP BY ALL
