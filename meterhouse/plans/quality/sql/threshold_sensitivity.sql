WITH trials AS (
    SELECT 'max_mph' AS setting, unnest([60, 80, 100, 150]) AS limit_value
    UNION ALL SELECT 'max_miles', unnest([100, 500, 1000, 2000])
    UNION ALL SELECT 'min_seconds', unnest([1, 30, 60, 120])
    UNION ALL SELECT 'max_seconds', unnest([10800, 21600, 86400, 172800])
),
candidates AS (
    SELECT miles, micros FROM raw WHERE passes[2] AND passes[3] AND passes[4] AND passes[7]
)
SELECT setting,
       limit_value,
       count(miles) AS kept_rows,
       (((sum(round(miles, 2)) * 20000)::HUGEINT + kept_rows) // (2 * kept_rows) * 0.0001)::DECIMAL(12, 4)
           AS mean_mi,
       max(round(miles, 2))::DECIMAL(10, 2) AS max_mi
FROM trials
LEFT JOIN candidates
    ON miles <= if(setting = 'max_miles', limit_value, 1000)
   AND micros >= if(setting = 'min_seconds', limit_value, 60) * 1000000::BIGINT
   AND micros <= if(setting = 'max_seconds', limit_value, 86400) * 1000000::BIGINT
   AND miles * 3600000000 <= micros * if(setting = 'max_mph', limit_value, 100)
GROUP BY setting, limit_value
