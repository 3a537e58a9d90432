-- Per system and feed: first and last bucket and the last 24 hours' totals.
WITH b AS (SELECT system, feed, min(datetime) AS first_hour, max(datetime) AS last_hour FROM trip_history GROUP BY ALL)
SELECT b.system, b.feed, b.first_hour, b.last_hour,
       coalesce(sum(t.trips) FILTER (WHERE t.datetime >= b.last_hour - INTERVAL 24 HOURS), 0)::BIGINT AS trips_24h,
       coalesce(sum(t."returns") FILTER (WHERE t.datetime >= b.last_hour - INTERVAL 24 HOURS), 0)::BIGINT AS returns_24h
FROM b JOIN trip_history t USING (system, feed) GROUP BY ALL
