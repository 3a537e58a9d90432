-- Station-feed trips and returns per system and stored hour.
WITH h AS (SELECT t.*, b.tz FROM trip_history t JOIN bike_systems b ON t.system = b.name WHERE t.feed = 'station')
SELECT system, datetime, NULL::VARCHAR AS station_id, NULL::VARCHAR AS vehicle_type_id,
       sum(trips)::BIGINT AS trips, sum("returns")::BIGINT AS "returns"
FROM h GROUP BY system, datetime
