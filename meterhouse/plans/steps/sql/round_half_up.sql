SELECT unrounded, unrounded::VARCHAR::DECIMAL(10, 2) AS total_amount, trips
FROM (SELECT total_amount AS unrounded, count(*) AS trips FROM raw WHERE valid GROUP BY ALL)
