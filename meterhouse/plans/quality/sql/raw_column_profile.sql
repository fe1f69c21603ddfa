WITH cells AS (
    FROM (
        SELECT source_file,
               COLUMNS(* EXCLUDE (
                   tpep_pickup_datetime, tpep_dropoff_datetime, store_and_fwd_flag, source_file, ingested_at
               ))::DOUBLE
        FROM raw_trips
    )
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (source_file))))
)
SELECT source_file,
       column_name,
       count(*) AS row_count,
       count(*) FILTER (cell IS NULL) AS null_rows,
       count(*) FILTER (isnan(cell)) AS nan_rows,
       count(*) FILTER (cell = 0) AS zero_rows,
       count(*) FILTER (cell < 0) AS negative_rows,
       count(DISTINCT if(isnan(cell), NULL, cell)) AS distinct_values,
       min(if(isnan(cell), NULL, cell)) AS min_value,
       max(if(isnan(cell), NULL, cell)) AS max_value
FROM cells
GROUP BY ALL
