WITH bins AS (
    SELECT bin_start_mi, count(distance_mi) AS trips
    FROM (SELECT (range * 0.5)::DECIMAL(4, 1) AS bin_start_mi FROM range(61))
    LEFT JOIN trips ON least(floor(distance_mi * 2) * 0.5, 30) = bin_start_mi
    GROUP BY bin_start_mi
)
SELECT bin_start_mi, trips,
       ((so_far * 2000000 + whole) // nullif(2 * whole, 0) * 0.0001)::DECIMAL(12, 4) AS cumulative_pct
FROM (SELECT *, sum(trips) OVER (ORDER BY bin_start_mi) AS so_far, sum(trips) OVER () AS whole FROM bins)
