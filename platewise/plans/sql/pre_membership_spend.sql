SELECT customer_id, count(*) AS item_count, sum(price)::DOUBLE AS amount_spent
FROM purchases JOIN members USING (customer_id) JOIN menu USING (product_id)
WHERE order_date < join_date
GROUP BY ALL
ORDER BY amount_spent DESC NULLS FIRST
