-- Rows, year and time range of each legacy hourly file.
SELECT system, feed, source_file,
       CASE WHEN regexp_extract(source_file, 'hourly\.([0-9]{4})', 1) <> ''
            THEN regexp_extract(source_file, 'hourly\.([0-9]{4})', 1)::INT END AS file_year,
       count(*)::BIGINT AS rows, min(datetime) AS first_hour, max(datetime) AS last_hour
FROM trip_history GROUP BY ALL
