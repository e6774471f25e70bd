SELECT count(*) - count(cancellation) AS count_successful_delivery FROM deliveries
