SELECT source_file,
       revision,
       (SELECT count(*) FROM raw_trips WHERE source_file = held.source_file) AS rows_before,
       count(*) AS rows_after,
       count(*) FILTER (trip_distance = 0) AS zero_distance_rows,
       min(tpep_pickup_datetime) AS first_pickup,
       max(tpep_pickup_datetime) AS last_pickup
FROM (FROM records QUALIFY revision = max(revision) OVER (PARTITION BY source_file)) AS held
GROUP BY source_file, revision
