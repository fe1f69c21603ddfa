SELECT range::INT AS stage,
       count(rule_no) AS remaining_rows,
       median(trip_distance) AS median_distance,
       max(trip_distance) AS max_distance
FROM range(9)
LEFT JOIN raw ON if(valid, 9, rule_no) > range
GROUP BY stage
