SELECT pickup_date,
       count(*) AS trips,
       count(*) FILTER (file_month > pickup_date) AS late_trips,
       ((2000000 * late_trips + count(*)) // (2 * count(*)) * 0.0001)::DECIMAL(12, 4) AS late_pct,
       coalesce(sum(total_amount) FILTER (file_month > pickup_date), 0)::DECIMAL(20, 2) AS late_revenue,
       max(file_month) AS last_file_month
FROM (
    SELECT *,
           try_cast(regexp_extract(source_file, '^yellow_tripdata_(\d{4}-\d{2})', 1) || '-01' AS DATE) AS file_month
    FROM trips
)
GROUP BY pickup_date
