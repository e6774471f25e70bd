SELECT order_id, ratings::BIGINT AS ratings FROM runner_ratings
