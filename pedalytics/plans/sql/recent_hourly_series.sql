-- Hourly trips of tracked systems over the seven days up to 23:00 local on the day of 2024-11-04 00:00 UTC.
WITH s AS (
  SELECT name AS system, tz, CAST(timezone(tz, TIMESTAMPTZ '2024-11-04 00:00:00+00') AS DATE) AS today
  FROM bike_systems WHERE tracking
)
SELECT t.system, t.datetime, sum(t.trips)::BIGINT AS trips
FROM trip_history t JOIN s ON t.system = s.system
WHERE t.feed = 'station'
  AND t.datetime BETWEEN timezone(s.tz, (s.today - 7) + INTERVAL 23 HOURS) AND timezone(s.tz, s.today + INTERVAL 23 HOURS)
GROUP BY ALL
