SELECT pickup_zone_id,
       date_trunc('hour', pickup_ts) AS hour_start,
       count(*) AS trips,
       sum(total_amount)::DECIMAL(20, 2) AS revenue
FROM trips
GROUP BY ALL
