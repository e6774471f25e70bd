WITH items AS (
    SELECT DISTINCT dense_rank() OVER (ORDER BY customer_id, order_date) AS basket, product_id
    FROM purchases WHERE customer_id IS NOT NULL AND order_date IS NOT NULL AND product_id IS NOT NULL
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS alone FROM items
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS baskets,
    count(*) * (SELECT max(basket) FROM items) / (a.alone * b.alone) AS lift
FROM counted a JOIN counted b ON a.basket = b.basket AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.alone, b.alone
