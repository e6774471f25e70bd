SELECT time_bucket(INTERVAL 7 DAY, registration_date, DATE '2021-01-01') AS week_start,
    count(*) AS count_runners_signed_up
FROM runners WHERE registration_date >= DATE '2021-01-01'
GROUP BY ALL ORDER BY week_start
