UNPIVOT (
    SELECT 'raw' AS layer, count(*) - count(COLUMNS('^source_file$|^ingested_at$')) FROM raw_trips
) ON COLUMNS(* EXCLUDE (layer)) INTO NAME column_name VALUE null_rows
UNION ALL
UNPIVOT (
    SELECT 'trusted' AS layer, count(*) - count(COLUMNS('_ts$|_date$|^distance_|^duration_min$|^source_file$'))
    FROM trips
) ON COLUMNS(* EXCLUDE (layer)) INTO NAME column_name VALUE null_rows
