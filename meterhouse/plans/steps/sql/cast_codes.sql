SELECT pickup_ts, passenger_count, rate_code_id, payment_type FROM trips
