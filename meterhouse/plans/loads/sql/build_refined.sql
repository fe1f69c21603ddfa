SELECT unnest(['volume_summary', 'day_activity', 'longest_trips', 'distance_profile', 'daily_series'])
           AS report,
       unnest([1, 1, least(count(*), 1) * 2, 1, count(DISTINCT pickup_date)]) AS row_count,
       unnest([
           count(*)::DECIMAL(24, 4),
           count(*) FILTER (pickup_date = DATE '2022-06-17' AND dropoff_date = DATE '2022-06-17'),
           max(distance_mi),
           median(distance_mi::DOUBLE)::DECIMAL(24, 4),
           sum(total_amount)::DECIMAL(24, 4)
       ]) AS headline
FROM trips
