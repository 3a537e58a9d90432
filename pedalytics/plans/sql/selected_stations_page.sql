-- Ranking and map markers of the active stations over the last seven local days.
WITH totals AS (
  SELECT h.system, h.station_id, CAST(sum(h.trips) AS BIGINT) AS trips, CAST(sum(h.returns) AS BIGINT) AS returns
  FROM trip_history h JOIN bike_systems b ON b.name = h.system
  WHERE h.feed = 'station'
    AND CAST(h.datetime AS TIMESTAMP) BETWEEN timezone('UTC', timezone(b.tz, TIMESTAMP '2024-10-24 00:00:00'))
      AND timezone('UTC', timezone(b.tz, TIMESTAMP '2024-10-31 23:00:00'))
  GROUP BY ALL
), page AS (
  SELECT t.*, s.name AS label, s.lat, s.lon
  FROM totals t JOIN station_list s ON s.system = t.system AND s.station_id = t.station_id
  WHERE s.active AND t.trips > 0
)
SELECT system, CAST(row_number() OVER (PARTITION BY system ORDER BY trips DESC, station_id) AS INTEGER) AS rank,
  station_id, label, trips, returns, lat, lon,
  CASE WHEN lat IS NOT NULL THEN 8 + 32.0::DOUBLE * trips / max(trips) FILTER (lat IS NOT NULL) OVER (PARTITION BY system) END AS size
FROM page
