WITH visits AS (
    SELECT customer_id, order_date,
        date_trunc('month', min(order_date) OVER (PARTITION BY customer_id))::DATE AS cohort_month
    FROM purchases WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
), activity AS (
    SELECT cohort_month, date_diff('month', cohort_month, order_date) AS months_since,
        count(DISTINCT customer_id) AS active_customers
    FROM visits GROUP BY ALL
), cohorts AS (
    SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM visits GROUP BY ALL
)
SELECT *, active_customers / cohort_size AS retention FROM activity JOIN cohorts USING (cohort_month)
