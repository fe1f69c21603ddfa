-- The outer join keeps the column names when there are no trips.
WITH cells AS (
    FROM (
        SELECT present, keyed.* EXCLUDE (present)
        FROM (SELECT 1)
        LEFT JOIN (SELECT true AS present, 'any' AS trip_id, COLUMNS(*)::VARCHAR FROM trips) AS keyed ON true
    )
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (present))))
)
SELECT column_name,
       count(present) AS row_count,
       count(present) - count(cell) AS null_count,
       min(number) AS min_value,
       max(number) AS max_value
FROM (
    SELECT *,
           if(column_name IN ('store_and_fwd_flag', 'source_file'), NULL, try_cast(cell AS DOUBLE)) AS number
    FROM cells
)
GROUP BY column_name
