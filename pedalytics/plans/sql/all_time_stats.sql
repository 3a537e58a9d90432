-- All-time totals, years, whole days tracked and average trips per day.
WITH t AS (SELECT t.*, b.tz FROM trip_history t JOIN bike_systems b ON t.system = b.name),
s AS (
  SELECT system, min(datetime) AS tracking_start, max(datetime) AS tracking_end,
         coalesce(sum(trips) FILTER (WHERE feed = 'station'), 0)::BIGINT AS total_trips,
         coalesce(sum("returns") FILTER (WHERE feed = 'station'), 0)::BIGINT AS total_returns,
         count(DISTINCT year(timezone(tz, datetime))) FILTER (WHERE feed = 'station')::BIGINT AS years
  FROM t GROUP BY system
), d AS (SELECT *, floor((epoch(tracking_end) - epoch(tracking_start)) / 86400)::BIGINT AS days_tracked FROM s)
SELECT *, CASE WHEN days_tracked > 0 THEN round_even(total_trips / days_tracked, 0) ELSE 0 END::BIGINT AS avg_daily_trips
FROM d
