WITH standings AS (
    SELECT customer_id, product_id, count(*) = max(count(*)) OVER (PARTITION BY customer_id) AS leads
    FROM purchases WHERE customer_id IS NOT NULL GROUP BY customer_id, product_id
)
SELECT customer_id, product_name FROM standings JOIN menu USING (product_id) WHERE leads ORDER BY customer_id
