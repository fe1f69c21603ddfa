SELECT report_date,
       count(*) FILTER (pickup_date = report_date) AS started,
       count(*) FILTER (dropoff_date = report_date) AS ended,
       count(*) FILTER (dropoff_date > report_date) AS left_day,
       count(*) FILTER (pickup_date < report_date) AS arrived
FROM (SELECT *, unnest(list_distinct([pickup_date, dropoff_date])) AS report_date FROM trips)
GROUP BY report_date
