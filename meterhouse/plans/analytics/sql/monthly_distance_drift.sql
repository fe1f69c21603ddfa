WITH months AS (
    SELECT month(pickup_date)::INT AS pickup_month, count(*) AS trips FROM trips GROUP BY ALL
),
gaps AS (
    SELECT own.pickup_month,
           abs(
               count(*) FILTER (month(pickup_date) = own.pickup_month) OVER shorter / own.trips
               - count(*) FILTER (month(pickup_date) = earlier.pickup_month) OVER shorter / earlier.trips
           ) AS gap
    FROM months AS own
    JOIN months AS earlier ON earlier.pickup_month = own.pickup_month - 1
    JOIN trips ON month(pickup_date) IN (own.pickup_month, earlier.pickup_month)
    WINDOW shorter AS (PARTITION BY own.pickup_month ORDER BY distance_mi)
)
SELECT pickup_month, trips, max(gap) AS drift
FROM months
LEFT JOIN gaps USING (pickup_month)
GROUP BY ALL
