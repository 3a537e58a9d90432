-- The 25 busiest stations per system with a display label.
WITH totals AS (
  SELECT system, station_id, sum(trips)::BIGINT AS trips, sum("returns")::BIGINT AS "returns"
  FROM trip_history WHERE feed = 'station' GROUP BY ALL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY system ORDER BY trips DESC, station_id) AS rank
  FROM totals WHERE station_id IS NOT NULL AND trips > 0
)
SELECT r.system, r.rank::INT AS rank, r.station_id,
       CASE WHEN s.station_id IS NOT NULL THEN s.name ELSE r.station_id END AS label, r.trips, r."returns"
FROM ranked r LEFT JOIN station_list s ON s.system = r.system AND s.station_id = r.station_id
WHERE r.rank <= 25
