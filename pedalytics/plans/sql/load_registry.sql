-- The registry with unset feed flags defaulting to true.
SELECT name, url, gbfs_system_id, tz, brand, city, province, country, tracking,
       coalesce(track_stations, true) AS track_stations, coalesce(track_free_bikes, true) AS track_free_bikes
FROM bike_systems
