WITH standings AS (
    SELECT product_id, count(*) AS sales_count, rank() OVER (ORDER BY count(*) DESC) AS place
    FROM purchases GROUP BY product_id
)
SELECT product_name, sales_count FROM standings JOIN menu USING (product_id) WHERE place = 1
