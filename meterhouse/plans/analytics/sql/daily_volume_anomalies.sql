WITH days AS (
    SELECT pickup_date, count(pickup_ts) AS trips
    FROM (SELECT DATE '2022-01-01' + range::INT AS pickup_date FROM range(365))
    LEFT JOIN trips USING (pickup_date)
    GROUP BY pickup_date
)
SELECT own.pickup_date,
       own.trips,
       median(other.trips)::DECIMAL(20, 1) AS typical_trips,
       CASE
           WHEN own.trips < 0.5 * typical_trips THEN 'low'
           WHEN own.trips > 1.5 * typical_trips THEN 'high'
           ELSE 'normal'
       END AS verdict
FROM days AS own
JOIN days AS other ON abs(other.pickup_date - own.pickup_date) IN (7, 14, 21, 28)
GROUP BY own.pickup_date, own.trips
