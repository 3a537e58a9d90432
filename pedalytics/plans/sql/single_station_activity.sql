-- Hourly activity of station '000001' of metro_hub.
WITH h AS (SELECT t.*, b.tz FROM trip_history t JOIN bike_systems b ON t.system = b.name WHERE t.feed = 'station')
SELECT system, datetime, station_id, NULL::VARCHAR AS vehicle_type_id,
       sum(trips)::BIGINT AS trips, sum("returns")::BIGINT AS "returns"
FROM h WHERE system = 'metro_hub' AND station_id = '000001' GROUP BY ALL
