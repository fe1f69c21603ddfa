WITH marked AS (
    SELECT source_file,
           tpep_pickup_datetime::DATE AS pickup_date,
           source_file IN ('yellow_tripdata_2022-03.parquet', 'yellow_tripdata_2022-06.parquet') AS recleaned,
           valid,
           if(
               recleaned,
               list_bool_and(passes[:5] || passes[7:]) AND micros BETWEEN 1000000 AND 10800000000,
               valid
           ) AS valid_after,
           try_cast(round(miles, 2) AS DECIMAL(10, 2)) AS distance_mi,
           try_cast(total_amount::VARCHAR AS DECIMAL(10, 2)) AS amount
    FROM raw
)
SELECT source_file,
       pickup_date,
       recleaned,
       count(*) FILTER (valid) AS trips_before,
       count(*) FILTER (valid_after) AS trips_after,
       coalesce(sum(distance_mi) FILTER (valid_after), 0)::DECIMAL(20, 2) AS total_distance_mi,
       coalesce(sum(amount) FILTER (valid_after), 0)::DECIMAL(20, 2) AS revenue
FROM marked
WHERE valid OR valid_after
GROUP BY ALL
