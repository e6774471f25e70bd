WITH measures AS (
    SELECT customer_id, max(max(order_date)) OVER () - max(order_date) AS recency_days,
        count(DISTINCT order_date) AS visit_days, coalesce(sum(price), 0) AS amount
    FROM purchases LEFT JOIN menu USING (product_id)
    WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
    GROUP BY customer_id
)
SELECT customer_id, recency_days, visit_days, amount::DOUBLE AS spend,
    1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER () AS recency_score,
    1 + 5 * (rank() OVER (ORDER BY visit_days) - 1) // count(*) OVER () AS frequency_score,
    1 + 5 * (rank() OVER (ORDER BY amount) - 1) // count(*) OVER () AS spend_score
FROM measures
