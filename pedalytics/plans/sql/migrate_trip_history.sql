-- Daily table rebuilt from all legacy hourly rows of registered systems.
SELECT t.system, t.feed, timezone(b.tz, date_trunc('day', timezone(b.tz, t.datetime))) AS datetime,
       t.station_id, t.vehicle_type_id, sum(t.trips)::BIGINT AS trips, sum(t."returns")::BIGINT AS "returns"
FROM trip_history t JOIN bike_systems b ON t.system = b.name GROUP BY ALL
