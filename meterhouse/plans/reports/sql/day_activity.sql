SELECT DATE '2022-06-17' AS report_date,
       count(*) FILTER (pickup_date = DATE '2022-06-17') AS started,
       count(*) FILTER (dropoff_date = DATE '2022-06-17') AS ended,
       count(*) FILTER (pickup_date = DATE '2022-06-17' AND dropoff_date = pickup_date) AS started_and_ended
FROM trips
