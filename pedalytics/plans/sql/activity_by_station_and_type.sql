-- Hourly station-feed activity per station and vehicle type.
WITH h AS (SELECT t.*, b.tz FROM trip_history t JOIN bike_systems b ON t.system = b.name WHERE t.feed = 'station')
SELECT system, datetime, station_id, vehicle_type_id,
       sum(trips)::BIGINT AS trips, sum("returns")::BIGINT AS "returns"
FROM h GROUP BY ALL
