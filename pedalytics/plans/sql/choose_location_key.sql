-- Per system: distinct positions, distinct stations (NULL counted) and the location key.
SELECT system, count(DISTINCT {'lat': lat, 'lon': lon})::BIGINT AS positions,
       count(DISTINCT {'s': station_id})::BIGINT AS stations,
       CASE WHEN count(DISTINCT {'lat': lat, 'lon': lon}) > count(DISTINCT {'s': station_id})
            THEN 'coordinates' ELSE 'station' END AS mode
FROM dockless_polls GROUP BY system
