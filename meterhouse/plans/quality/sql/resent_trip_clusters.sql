WITH RECURSIVE points AS (
    SELECT *,
           dense_rank() OVER (
               ORDER BY vendor_id, pu_location_id, do_location_id, trip_distance, total_amount
           ) AS ride,
           dense_rank() OVER (
               ORDER BY vendor_id, pu_location_id, do_location_id, trip_distance, total_amount,
                        tpep_pickup_datetime, tpep_dropoff_datetime
           ) AS point
    FROM raw
    WHERE valid
),
spots AS (
    SELECT DISTINCT ride, point, epoch_us(tpep_pickup_datetime) AS x, epoch_us(tpep_dropoff_datetime) AS y
    FROM points
),
links AS (
    SELECT a.point, b.point AS neighbour
    FROM spots AS a
    JOIN spots AS b ON a.ride = b.ride AND greatest(abs(a.x - b.x), abs(a.y - b.y)) <= 60000000
),
reach AS (
    SELECT point, point AS reached FROM spots
    UNION
    SELECT reach.point, neighbour FROM reach JOIN links ON links.point = reached
)
SELECT vendor_id,
       pu_location_id AS pickup_zone_id,
       do_location_id AS dropoff_zone_id,
       min(tpep_pickup_datetime) AS first_pickup,
       max(tpep_pickup_datetime) AS last_pickup,
       count(*) AS records,
       count(DISTINCT source_file) AS source_files
FROM points
JOIN (SELECT point, min(reached) AS cluster FROM reach GROUP BY point) USING (point)
GROUP BY cluster, vendor_id, pu_location_id, do_location_id
HAVING count(*) > 1
