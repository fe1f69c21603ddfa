WITH cells AS (
    FROM (
        SELECT source_file, revision, valid,
               epoch(tpep_pickup_datetime) AS tpep_pickup_datetime,
               epoch(tpep_dropoff_datetime) AS tpep_dropoff_datetime,
               COLUMNS('_count$|_distance$|^rate_|_type$|_amount$|^extra$|_tax$|_surcharge$|_fee$')::DOUBLE
        FROM judged
    )
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (source_file, revision, valid))))
)
SELECT source_file,
       revision,
       column_name,
       if(cell IS NULL, 'not_null', 'fits_type') AS check_name,
       count(*) AS violations,
       count(*) FILTER (valid) AS violations_in_valid
FROM cells
WHERE CASE
    WHEN column_name LIKE 'tpep%' THEN cell IS NULL
    WHEN column_name IN ('passenger_count', 'rate_code_id', 'payment_type')
        THEN round(cell) NOT BETWEEN -32768 AND 32767
    ELSE abs(cell) >= 99999999.995 OR (cell IS NULL AND column_name = 'trip_distance')
END
GROUP BY ALL
