SELECT source_file,
       vendor_id,
       count(*) AS raw_rows,
       count(*) FILTER (NOT valid) AS discarded_rows,
       ((discarded_rows * 2000000 + raw_rows) // nullif(2 * raw_rows, 0) * 0.0001)::DECIMAL(12, 4)
           AS discarded_pct,
       count(*) FILTER (passenger_count IS NULL) AS missing_passenger_rows,
       count(*) FILTER (origin.location_id IS NULL OR destination.location_id IS NULL) AS unknown_zone_rows,
       count(*) FILTER (store_and_fwd_flag NOT IN ('Y', 'N')) AS odd_flag_rows
FROM raw
LEFT JOIN zones AS origin ON origin.location_id = pu_location_id
LEFT JOIN zones AS destination ON destination.location_id = do_location_id
GROUP BY source_file, vendor_id
