-- Active and total stored stations per system.
SELECT system, count(*) FILTER (WHERE active) AS active_stations, count(*) AS total_stations
FROM station_list GROUP BY system
