-- Located stations with trips, marker size and the system's mean position.
WITH totals AS (
  SELECT system, station_id, sum(trips)::BIGINT AS trips, sum("returns")::BIGINT AS "returns"
  FROM trip_history WHERE feed = 'station' GROUP BY ALL
), kept AS (
  SELECT t.system, t.station_id, s.name, s.lat, s.lon, t.trips, t."returns"
  FROM totals t JOIN station_list s ON s.system = t.system AND s.station_id = t.station_id
  WHERE s.lat IS NOT NULL AND t.trips > 0
)
SELECT system, station_id, name, lat, lon, trips, "returns",
       8 + 32 * trips / max(trips) OVER (PARTITION BY system) AS size,
       avg(lat) OVER (PARTITION BY system) AS center_lat, avg(lon) OVER (PARTITION BY system) AS center_lon
FROM kept
