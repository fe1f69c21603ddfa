WITH latest AS (
    SELECT source_file, max(revision) AS latest FROM reissued_trips GROUP BY source_file
),
copies AS (
    SELECT * EXCLUDE (revision),
           count(*) FILTER (revision = 0) AS old_rows,
           count(*) FILTER (revision = latest) AS new_rows
    FROM records
    JOIN latest USING (source_file)
    WHERE revision IN (0, latest)
    GROUP BY ALL
)
SELECT source_file,
       tpep_pickup_datetime::DATE AS pickup_date,
       sum(least(old_rows, new_rows))::BIGINT AS unchanged_rows,
       sum(greatest(old_rows - new_rows, 0))::BIGINT AS removed_rows,
       sum(greatest(new_rows - old_rows, 0))::BIGINT AS added_rows
FROM copies
GROUP BY ALL
