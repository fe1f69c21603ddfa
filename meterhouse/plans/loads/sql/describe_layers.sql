SELECT *
FROM (
    VALUES ('raw', 'yellow_tripdata', (SELECT count(*) FROM raw)),
           ('trusted', 'trips', (SELECT count(*) FROM trips)),
           ('refined', 'volume_summary', 1),
           ('refined', 'day_activity', 1),
           ('refined', 'longest_trips', (SELECT least(count(*), 1) * 2 FROM trips)),
           ('refined', 'distance_profile', 1),
           ('refined', 'daily_series', (SELECT count(DISTINCT pickup_date) FROM trips))
) AS listing (layer, table_name, row_count)
