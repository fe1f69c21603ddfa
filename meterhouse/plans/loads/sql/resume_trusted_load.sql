SELECT source_file,
       count(pickup_ts) AS trusted_rows,
       coalesce(sum(total_amount), 0)::DECIMAL(20, 2) AS revenue
FROM (SELECT DISTINCT source_file FROM raw)
LEFT JOIN trips USING (source_file)
GROUP BY source_file
