-- Tracked (system, feed) pairs.
SELECT name AS system, 'station' AS feed FROM bike_systems WHERE tracking AND coalesce(track_stations, true)
UNION ALL
SELECT name, 'free_bike' FROM bike_systems WHERE tracking AND coalesce(track_free_bikes, true)
