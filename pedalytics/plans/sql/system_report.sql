-- Daily health report per system at 2024-11-04 00:00 UTC.
WITH l AS (
  SELECT b.name AS system, max(r.polled_at) FILTER (WHERE r.ok) AS latest_update
  FROM bike_systems b LEFT JOIN poll_results r ON r.system = b.name GROUP BY b.name
), h AS (
  SELECT system, min(datetime) AS tracking_start, max(datetime) AS tracking_end FROM trip_history GROUP BY system
), s AS (
  SELECT system, count(*) FILTER (WHERE active) AS active_stations, count(*) AS total_stations FROM station_list GROUP BY system
), b AS (SELECT system, feed, max(datetime) AS last_hour FROM trip_history GROUP BY ALL),
f AS (
  SELECT b.system, b.feed, sum(t.trips) FILTER (WHERE t.datetime >= b.last_hour - INTERVAL 24 HOURS) AS trips,
         sum(t."returns") FILTER (WHERE t.datetime >= b.last_hour - INTERVAL 24 HOURS) AS rets
  FROM b JOIN trip_history t USING (system, feed) GROUP BY ALL
)
SELECT l.system, l.latest_update,
       floor((epoch(TIMESTAMPTZ '2024-11-04 00:00:00+00') - epoch(l.latest_update)) / 60)::BIGINT AS age_minutes,
       coalesce(floor((epoch(TIMESTAMPTZ '2024-11-04 00:00:00+00') - epoch(l.latest_update)) / 60) > 60, false) AS stale,
       h.tracking_start, h.tracking_end,
       coalesce(s.active_stations, 0)::BIGINT AS active_stations, coalesce(s.total_stations, 0)::BIGINT AS total_stations,
       coalesce(fs.trips, CASE WHEN fs.system IS NOT NULL THEN 0 END)::BIGINT AS station_trips_24h,
       coalesce(fs.rets, CASE WHEN fs.system IS NOT NULL THEN 0 END)::BIGINT AS station_returns_24h,
       coalesce(ff.trips, CASE WHEN ff.system IS NOT NULL THEN 0 END)::BIGINT AS free_bike_trips_24h,
       coalesce(ff.rets, CASE WHEN ff.system IS NOT NULL THEN 0 END)::BIGINT AS free_bike_returns_24h
FROM l LEFT JOIN h USING (system) LEFT JOIN s USING (system)
LEFT JOIN f fs ON fs.system = l.system AND fs.feed = 'station'
LEFT JOIN f ff ON ff.system = l.system AND ff.feed = 'free_bike'
