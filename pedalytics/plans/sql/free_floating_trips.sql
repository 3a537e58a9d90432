-- Hourly free-floating trips where a location that a poll lacks is empty.
WITH p AS (SELECT d.*, b.tz FROM dockless_polls d JOIN bike_systems b ON d.system = b.name),
modes AS (
  SELECT system, count(DISTINCT {'lat': lat, 'lon': lon}) > count(DISTINCT {'s': station_id}) AS by_coords
  FROM p GROUP BY system
), r AS (
  SELECT p.system, p.tz, p.datetime, CASE WHEN NOT m.by_coords THEN p.station_id END AS station_id,
    CASE WHEN m.by_coords THEN {'lat': p.lat, 'lon': p.lon} END AS place, p.vehicle_type_id, avg(p.num_bikes_available) AS reading
  FROM p JOIN modes m USING (system) GROUP BY ALL
), polls AS (
  SELECT system, datetime, lead(datetime) OVER w AS next_poll, lag(datetime) OVER w AS previous_poll
  FROM (SELECT DISTINCT system, datetime FROM r) WINDOW w AS (PARTITION BY system ORDER BY datetime)
), counted AS (
  SELECT a.system, a.tz, a.datetime, a.station_id, a.vehicle_type_id,
    CASE WHEN polls.next_poll IS NULL THEN 0 ELSE trunc(a.reading - coalesce(b.reading, 0))::BIGINT END AS delta
  FROM r a JOIN polls USING (system, datetime)
  LEFT JOIN r b ON b.system = a.system AND b.datetime = polls.next_poll AND b.station_id IS NOT DISTINCT FROM a.station_id
    AND b.place IS NOT DISTINCT FROM a.place AND b.vehicle_type_id IS NOT DISTINCT FROM a.vehicle_type_id
), appeared AS (
  SELECT b.system, b.tz, polls.previous_poll AS datetime, b.station_id, b.vehicle_type_id, -trunc(b.reading)::BIGINT AS delta
  FROM r b JOIN polls USING (system, datetime)
  LEFT JOIN r a ON a.system = b.system AND a.datetime = polls.previous_poll AND a.station_id IS NOT DISTINCT FROM b.station_id
    AND a.place IS NOT DISTINCT FROM b.place AND a.vehicle_type_id IS NOT DISTINCT FROM b.vehicle_type_id
  WHERE polls.previous_poll IS NOT NULL AND a.system IS NULL AND b.reading >= 1
)
SELECT system,
  datetime - to_microseconds(((epoch_us(timezone(tz, datetime)) % 3600000000) + 3600000000) % 3600000000) AS datetime,
  station_id, vehicle_type_id, sum(greatest(delta, 0))::BIGINT AS trips, sum(greatest(-delta, 0))::BIGINT AS "returns"
FROM (SELECT * FROM counted UNION ALL SELECT * FROM appeared) GROUP BY ALL
