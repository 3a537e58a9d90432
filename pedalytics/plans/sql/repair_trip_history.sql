-- Stale file copies count only for keys that no other file holds.
WITH files AS (
  SELECT *, source_file LIKE '%\_old.parquet' ESCAPE '\' AS stale FROM trip_history
), keys AS (
  SELECT *, bool_and(stale) OVER (PARTITION BY system, feed, datetime, station_id, vehicle_type_id) AS recovered FROM files
)
SELECT system, feed, datetime, station_id, vehicle_type_id,
  CAST(sum(trips) AS BIGINT) AS trips, CAST(sum(returns) AS BIGINT) AS returns, recovered
FROM keys WHERE recovered OR NOT stale
GROUP BY ALL
