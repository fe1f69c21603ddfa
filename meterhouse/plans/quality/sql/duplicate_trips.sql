SELECT vendor_id, pickup_ts, dropoff_ts, pickup_zone_id, dropoff_zone_id,
       count(*) AS copies,
       count(DISTINCT source_file) AS source_files,
       min(source_file) AS first_file,
       (sum(total_amount) - max(total_amount))::DECIMAL(20, 2) AS excess_revenue
FROM trips
GROUP BY ALL
HAVING copies > 1
