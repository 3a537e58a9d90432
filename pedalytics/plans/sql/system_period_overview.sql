-- October 2024 (local) overview per system: totals, busiest hour, busiest station, active stations.
WITH r AS (
  SELECT t.* FROM trip_history t JOIN bike_systems b ON t.system = b.name
  WHERE t.feed = 'station' AND t.datetime >= timezone(b.tz, TIMESTAMP '2024-10-01 00:00:00')
    AND t.datetime <= timezone(b.tz, TIMESTAMP '2024-10-31 23:00:00')
), hours AS (SELECT system, datetime, sum(trips) AS trips, sum("returns") AS rets FROM r GROUP BY ALL),
tot AS (SELECT system, sum(trips)::BIGINT AS total_trips, sum(rets)::BIGINT AS total_returns, max(trips)::BIGINT AS peak_trips
        FROM hours GROUP BY system),
st AS (SELECT system, station_id, sum(trips) AS trips FROM r WHERE station_id IS NOT NULL GROUP BY ALL HAVING sum(trips) > 0),
best AS (SELECT system, arg_min(station_id, (-trips, station_id)) AS top_station FROM st GROUP BY system),
act AS (SELECT system, count(*) FILTER (WHERE active) AS n FROM station_list GROUP BY system)
SELECT tot.system, total_trips, total_returns, peak_trips, best.top_station, coalesce(act.n, 0)::BIGINT AS active_stations
FROM tot LEFT JOIN best USING (system) LEFT JOIN act USING (system)
