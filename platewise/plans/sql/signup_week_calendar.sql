WITH span AS (
    SELECT DATE '2021-01-01' AS first_day, greatest(max(registration_date), first_day) AS last_day FROM runners
), weeks AS (
    SELECT unnest(generate_series(first_day, last_day, INTERVAL 7 DAY))::DATE AS week_start FROM span
)
SELECT week_start,
    (SELECT count(*) FROM runners WHERE registration_date BETWEEN week_start AND week_start + 6) AS signups,
    (SELECT count(*) FROM runners WHERE registration_date <= week_start + 6) AS fleet_size
FROM weeks
