SELECT source_file,
       date_trunc('month', tpep_pickup_datetime)::DATE AS pickup_month,
       date_diff(
           'month',
           pickup_month,
           try_cast(regexp_extract(source_file, '^yellow_tripdata_(\d{4}-\d{2})', 1) || '-01' AS DATE)
       )::INT AS months_late,
       count(*) AS raw_rows,
       count(*) FILTER (valid) AS valid_trips
FROM raw
GROUP BY source_file, pickup_month
