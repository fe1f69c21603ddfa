SELECT unit, q[1] AS q1, q[2] AS q2, q[3] AS q3, (q[3] - q[1])::DECIMAL(12, 4) AS iqr
FROM (
    SELECT 'mi' AS unit, quantile_cont(distance_mi::DOUBLE, [0.25, 0.5, 0.75])::DECIMAL(12, 4)[] AS q
    FROM trips
    UNION ALL
    SELECT 'km', quantile_cont(distance_km::DOUBLE, [0.25, 0.5, 0.75])::DECIMAL(12, 4)[]
    FROM trips
)
