-- Daily series of stations 000001 to 000003 of metro_hub.
WITH h AS (SELECT t.*, b.tz FROM trip_history t JOIN bike_systems b ON t.system = b.name WHERE t.feed = 'station')
SELECT system, timezone(tz, date_trunc('day', timezone(tz, datetime))) AS datetime,
       sum(trips)::BIGINT AS trips, sum("returns")::BIGINT AS "returns"
FROM h WHERE system = 'metro_hub' AND station_id IN ('000001', '000002', '000003') GROUP BY ALL
