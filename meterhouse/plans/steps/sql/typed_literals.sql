SELECT count(*) FILTER (tpep_pickup_datetime = TIMESTAMP '2022-01-01') AS at_year_start,
       count(*) FILTER (tpep_pickup_datetime = TIMESTAMP '2023-01-01') AS at_year_end,
       count(*) FILTER (tpep_dropoff_datetime = TIMESTAMP '2022-06-17') AS at_report_day_start,
       count(*) FILTER (micros = 60000000) AS at_min_seconds,
       count(*) FILTER (micros = 86400000000) AS at_max_seconds,
       count(*) FILTER (trip_distance = 1000) AS at_max_miles
FROM raw
