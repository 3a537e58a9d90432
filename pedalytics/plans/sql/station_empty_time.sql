-- Seconds observed, seconds without vehicles and the longest such stretch per station.
WITH polls AS (
  SELECT system, datetime, lead(datetime) OVER (PARTITION BY system ORDER BY datetime) AS next_poll,
    row_number() OVER (PARTITION BY system ORDER BY datetime) AS n
  FROM (SELECT DISTINCT system, datetime FROM station_polls)
), types AS (
  SELECT system, datetime, station_id, vehicle_type_id, avg(num_bikes_available) AS bikes
  FROM station_polls WHERE station_id IS NOT NULL GROUP BY ALL
), counts AS (
  SELECT system, datetime, station_id, sum(bikes) AS bikes FROM types GROUP BY ALL
), held AS (
  SELECT c.system, c.station_id, p.n, c.bikes, coalesce(epoch_us(p.next_poll) - epoch_us(p.datetime), 0) AS us
  FROM counts c JOIN polls p ON p.system = c.system AND p.datetime = c.datetime
), stretches AS (
  SELECT system, station_id, sum(us) AS us FROM (
    SELECT *, n - row_number() OVER (PARTITION BY system, station_id ORDER BY n) AS stretch FROM held WHERE bikes <= 0)
  GROUP BY system, station_id, stretch
), longest AS (
  SELECT system, station_id, max(us) AS us FROM stretches GROUP BY ALL
)
SELECT h.system, h.station_id,
  coalesce(sum(h.us) FILTER (h.bikes IS NOT NULL), 0) / 1e6 AS observed_seconds,
  coalesce(sum(h.us) FILTER (h.bikes <= 0), 0) / 1e6 AS empty_seconds,
  coalesce(any_value(l.us), 0) / 1e6 AS longest_empty_seconds
FROM held h LEFT JOIN longest l ON l.system = h.system AND l.station_id = h.station_id
GROUP BY h.system, h.station_id
