WITH sales AS (
    SELECT *, order_date - join_date AS days_in
    FROM members LEFT JOIN purchases USING (customer_id) LEFT JOIN menu USING (product_id)
    WHERE join_date IS NOT NULL
), months AS (
    SELECT
        date_trunc('month', join_date)::DATE AS join_month,
        count(DISTINCT customer_id) AS member_count,
        count(DISTINCT (customer_id, order_date)) FILTER (days_in BETWEEN -28 AND -1) AS visits_before,
        count(DISTINCT (customer_id, order_date)) FILTER (days_in BETWEEN 1 AND 28) AS visits_after,
        coalesce(sum(price) FILTER (days_in BETWEEN -28 AND -1), 0)::DOUBLE AS spend_before,
        coalesce(sum(price) FILTER (days_in BETWEEN 1 AND 28), 0)::DOUBLE AS spend_after
    FROM sales GROUP BY ALL
)
SELECT *, spend_after / nullif(spend_before, 0) AS spend_ratio FROM months
