WITH steps AS (
    SELECT unnest([pickup_ts, dropoff_ts, dropoff_date::TIMESTAMP]) AS instant, unnest([1, -1, 0]) AS step
    FROM trips
)
SELECT instant::DATE AS report_date,
       max(under_way)::BIGINT AS peak_trips,
       first(instant ORDER BY under_way DESC, instant) AS peak_ts
FROM (SELECT instant, sum(step) OVER (ORDER BY instant) AS under_way FROM steps)
WHERE under_way > 0
GROUP BY report_date
