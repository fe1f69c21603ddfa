SELECT count(*) AS total_trips FROM trips
