SELECT * FROM trips WHERE DATE '2022-06-17' IN (pickup_date, dropoff_date)
