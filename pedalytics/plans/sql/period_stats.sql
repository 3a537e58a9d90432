-- Station-feed totals and the busiest hour per system.
WITH h AS (SELECT t.*, b.tz FROM trip_history t JOIN bike_systems b ON t.system = b.name WHERE t.feed = 'station'), hours AS (SELECT system, datetime, sum(trips) AS trips, sum("returns") AS r FROM h GROUP BY ALL)
SELECT system, sum(trips)::BIGINT AS total_trips, sum(r)::BIGINT AS total_returns, max(trips)::BIGINT AS peak_trips
FROM hours GROUP BY system
