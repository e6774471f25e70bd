WITH RECURSIVE items AS (
    SELECT DISTINCT dense_rank() OVER (ORDER BY customer_id, order_date) AS basket, product_id
    FROM purchases WHERE customer_id IS NOT NULL AND order_date IS NOT NULL AND product_id IS NOT NULL
), grown AS (
    SELECT basket, [product_id] AS products FROM items
    UNION ALL
    SELECT basket, longer
    FROM (
        SELECT basket, list_append(products, product_id) AS longer
        FROM grown JOIN items USING (basket) WHERE product_id > products[-1]
    )
    QUALIFY 200 * count(*) OVER (PARTITION BY longer) >= (SELECT greatest(max(basket), 400) FROM items)
)
SELECT array_to_string(products, ', ') AS product_ids, len(products) AS set_size, count(*) AS baskets,
    count(*) / (SELECT max(basket) FROM items) AS support
FROM grown WHERE len(products) >= 2
GROUP BY products
