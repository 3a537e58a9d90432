-- Station-feed history rows between local hours 2024-01-01 00 and 2024-06-30 23, inclusive.
SELECT t.system, t.feed, t.source_file, t.datetime, t.station_id, t.vehicle_type_id, t.trips, t."returns"
FROM trip_history t JOIN bike_systems b ON t.system = b.name
WHERE t.feed = 'station'
  AND t.datetime >= timezone(b.tz, TIMESTAMP '2024-01-01 00:00:00')
  AND t.datetime <= timezone(b.tz, TIMESTAMP '2024-06-30 23:00:00')
