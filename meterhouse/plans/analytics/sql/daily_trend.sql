WITH days AS (
    SELECT pickup_date, count(pickup_ts) AS trips, coalesce(sum(total_amount), 0)::DECIMAL(20, 2) AS revenue
    FROM (SELECT DATE '2022-01-01' + range::INT AS pickup_date FROM range(365))
    LEFT JOIN trips USING (pickup_date)
    GROUP BY pickup_date
),
windows AS (
    SELECT *,
           sum(trips) OVER (ORDER BY pickup_date ROWS 6 PRECEDING) AS week_trips,
           count(*) OVER (ORDER BY pickup_date ROWS 6 PRECEDING) AS week_days,
           nullif(lag(trips, 7) OVER (ORDER BY pickup_date), 0) AS earlier
    FROM days
)
SELECT pickup_date, trips, revenue,
       ((week_trips * 20000 + week_days) // (2 * week_days) * 0.0001)::DECIMAL(20, 4) AS mean_trips_7d,
       (sum(revenue) OVER (ORDER BY pickup_date))::DECIMAL(20, 2) AS revenue_to_date,
       (
           (abs(trips - earlier) * 2000000 + earlier) // (2 * earlier) * sign(trips - earlier) * 0.0001
       )::DECIMAL(20, 4) AS week_change_pct
FROM windows
