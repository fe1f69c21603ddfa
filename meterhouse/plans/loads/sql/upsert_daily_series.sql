WITH reports AS (
    SELECT is_new,
           pickup_date,
           count(*) AS trips,
           (((sum(distance_mi) * 20000)::HUGEINT + count(*)) // (2 * count(*)) * 0.0001)::DECIMAL(12, 4)
               AS mean_distance_mi,
           sum(distance_mi)::DECIMAL(20, 2) AS total_distance_mi,
           (((sum(duration_min) * 200)::HUGEINT + count(*)) // (2 * count(*)) * 0.01)::DECIMAL(10, 2)
               AS mean_duration_min,
           sum(total_amount)::DECIMAL(20, 2) AS revenue
    FROM (SELECT false AS is_new, * FROM trips UNION ALL BY NAME SELECT true AS is_new, * FROM current_trips)
    GROUP BY is_new, pickup_date
)
SELECT pickup_date,
       CASE
           WHEN earlier.trips IS NULL THEN 'inserted'
           WHEN later.trips IS NULL THEN 'deleted'
           WHEN earlier = later THEN 'unchanged'
           ELSE 'updated'
       END AS action,
       later.* EXCLUDE (pickup_date)
FROM (SELECT * EXCLUDE (is_new) FROM reports WHERE NOT is_new) AS earlier
FULL JOIN (SELECT * EXCLUDE (is_new) FROM reports WHERE is_new) AS later USING (pickup_date)
