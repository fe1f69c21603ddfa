WITH pickups AS (
    SELECT pickup_zone_id,
           pickup_ts,
           pickup_ts >= lag(pickup_ts) OVER in_order + INTERVAL 5 MINUTE AS after_break
    FROM trips
    WHERE pickup_zone_id IS NOT NULL
    WINDOW in_order AS (PARTITION BY pickup_zone_id ORDER BY pickup_ts)
)
SELECT pickup_zone_id, min(pickup_ts) AS first_pickup, max(pickup_ts) AS last_pickup, count(*) AS trips
FROM (
    SELECT *, count(*) FILTER (after_break) OVER (PARTITION BY pickup_zone_id ORDER BY pickup_ts) AS spell_no
    FROM pickups
)
GROUP BY pickup_zone_id, spell_no
