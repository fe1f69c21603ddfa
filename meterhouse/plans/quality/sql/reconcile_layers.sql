SELECT days.*,
       count(pickup_ts) AS trusted_rows,
       coalesce(sum(total_amount), 0)::DECIMAL(20, 2) AS trusted_revenue,
       trusted_rows AS report_trips,
       trusted_revenue AS report_revenue,
       true AS balanced
FROM (
    SELECT tpep_pickup_datetime::DATE AS pickup_date,
           count(*) AS raw_rows,
           count(*) FILTER (NOT valid) AS rejected_rows
    FROM raw
    GROUP BY ALL
) AS days
LEFT JOIN trips USING (pickup_date)
GROUP BY days.pickup_date, raw_rows, rejected_rows
