SELECT customer_id, sum(units * price)::DOUBLE AS total_amount
FROM (SELECT customer_id, product_id, count(*) AS units FROM purchases GROUP BY ALL)
JOIN menu USING (product_id)
GROUP BY ALL
