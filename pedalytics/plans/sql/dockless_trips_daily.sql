-- Daily free-floating trips per local day, station and type.
WITH hourly AS (
WITH p AS (SELECT d.*, b.tz FROM dockless_polls d JOIN bike_systems b ON d.system = b.name),
modes AS (
  SELECT system, count(DISTINCT {'lat': lat, 'lon': lon}) > count(DISTINCT {'s': station_id}) AS by_coords
  FROM p GROUP BY system
), k AS (
  SELECT p.system, p.tz, p.datetime,
         CASE WHEN NOT m.by_coords THEN p.station_id END AS station_id,
         CASE WHEN m.by_coords THEN p.lat END AS klat, CASE WHEN m.by_coords THEN p.lon END AS klon,
         p.vehicle_type_id, p.num_bikes_available
  FROM p JOIN modes m USING (system)
), r AS (
  SELECT system, tz, datetime, station_id, klat, klon, vehicle_type_id, avg(num_bikes_available) AS reading
  FROM k GROUP BY ALL
), polls AS (
  SELECT system, datetime, lead(datetime) OVER (PARTITION BY system ORDER BY datetime) AS next_poll
  FROM (SELECT DISTINCT system, datetime FROM r)
), d AS (
  SELECT a.system, a.tz, a.datetime, a.station_id, a.vehicle_type_id,
         CASE WHEN a.reading IS NOT NULL AND b.reading IS NOT NULL
              THEN trunc(a.reading - b.reading)::BIGINT ELSE 0 END AS delta
  FROM r a JOIN polls USING (system, datetime)
  LEFT JOIN r b ON b.system = a.system AND b.datetime = polls.next_poll
   AND b.station_id IS NOT DISTINCT FROM a.station_id AND b.klat IS NOT DISTINCT FROM a.klat
   AND b.klon IS NOT DISTINCT FROM a.klon AND b.vehicle_type_id IS NOT DISTINCT FROM a.vehicle_type_id
)
SELECT system,
       datetime - to_microseconds(((epoch_us(timezone(tz, datetime)) % 3600000000) + 3600000000) % 3600000000) AS datetime,
       station_id, vehicle_type_id,
       sum(greatest(delta, 0))::BIGINT AS trips, sum(greatest(-delta, 0))::BIGINT AS "returns"
FROM d GROUP BY ALL
)
SELECT h.system, timezone(b.tz, date_trunc('day', timezone(b.tz, h.datetime))) AS datetime,
       h.station_id, h.vehicle_type_id, sum(h.trips)::BIGINT AS trips, sum(h."returns")::BIGINT AS "returns"
FROM hourly h JOIN bike_systems b ON h.system = b.name GROUP BY ALL
