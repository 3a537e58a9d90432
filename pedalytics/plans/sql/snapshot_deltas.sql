-- Per reading: mean count, the system's next poll, delta, trips and returns.
WITH r AS (
  SELECT system, datetime, station_id, vehicle_type_id, avg(num_bikes_available) AS reading
  FROM station_polls GROUP BY ALL
), polls AS (
  SELECT system, datetime, lead(datetime) OVER (PARTITION BY system ORDER BY datetime) AS next_poll
  FROM (SELECT DISTINCT system, datetime FROM r)
), d AS (
  SELECT a.system, a.datetime, a.station_id, a.vehicle_type_id, a.reading, polls.next_poll,
         CASE WHEN a.reading IS NOT NULL AND b.reading IS NOT NULL
              THEN trunc(a.reading - b.reading)::BIGINT ELSE 0 END AS delta
  FROM r a JOIN polls USING (system, datetime)
  LEFT JOIN r b ON b.system = a.system AND b.datetime = polls.next_poll
   AND b.station_id IS NOT DISTINCT FROM a.station_id AND b.vehicle_type_id IS NOT DISTINCT FROM a.vehicle_type_id
)
SELECT *, greatest(delta, 0)::BIGINT AS trips, greatest(-delta, 0)::BIGINT AS "returns" FROM d
