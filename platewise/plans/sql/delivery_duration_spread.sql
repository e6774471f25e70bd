SELECT longest - shortest AS max_duration_diff_in_min
FROM (SELECT max(duration)::BIGINT AS longest, min(duration) AS shortest FROM deliveries)
