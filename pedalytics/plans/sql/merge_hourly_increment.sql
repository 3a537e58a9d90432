-- Station-feed history plus the hourly estimates from the polls, summed per key.
WITH hourly AS (
WITH p AS (
  SELECT sp.*, bs.tz FROM station_polls sp JOIN bike_systems bs ON sp.system = bs.name
), r AS (
  SELECT system, tz, datetime, station_id, vehicle_type_id, avg(num_bikes_available) AS reading
  FROM p GROUP BY ALL
), polls AS (
  SELECT system, datetime, lead(datetime) OVER (PARTITION BY system ORDER BY datetime) AS next_poll
  FROM (SELECT DISTINCT system, datetime FROM r)
), d AS (
  SELECT a.system, a.tz, a.datetime, a.station_id, a.vehicle_type_id,
         CASE WHEN a.reading IS NOT NULL AND b.reading IS NOT NULL
              THEN trunc(a.reading - b.reading)::BIGINT ELSE 0 END AS delta
  FROM r a JOIN polls USING (system, datetime)
  LEFT JOIN r b ON b.system = a.system AND b.datetime = polls.next_poll
   AND b.station_id IS NOT DISTINCT FROM a.station_id
   AND b.vehicle_type_id IS NOT DISTINCT FROM a.vehicle_type_id
)
SELECT system,
       datetime - to_microseconds(((epoch_us(timezone(tz, datetime)) % 3600000000) + 3600000000) % 3600000000) AS datetime,
       station_id, vehicle_type_id,
       sum(greatest(delta, 0))::BIGINT AS trips, sum(greatest(-delta, 0))::BIGINT AS "returns"
FROM d GROUP BY ALL
), hist AS (
  SELECT t.system, t.datetime, t.station_id, t.vehicle_type_id, t.trips, t."returns"
  FROM trip_history t JOIN bike_systems b ON t.system = b.name WHERE t.feed = 'station'
)
SELECT system, datetime, station_id, vehicle_type_id, sum(trips)::BIGINT AS trips, sum("returns")::BIGINT AS "returns"
FROM (SELECT * FROM hist UNION ALL SELECT * FROM hourly) GROUP BY ALL
