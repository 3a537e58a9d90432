-- Trips in the local hour, day, month and year that hold 2024-02-29 17:00.
WITH periods AS (
  SELECT * FROM (VALUES ('h', TIMESTAMP '2024-02-29 17:00:00', INTERVAL 1 hour), ('d', TIMESTAMP '2024-02-29 00:00:00', INTERVAL 1 day),
                        ('m', TIMESTAMP '2024-02-01 00:00:00', INTERVAL 1 month), ('y', TIMESTAMP '2024-01-01 00:00:00', INTERVAL 1 year)) v(frequency, start, length)
)
SELECT h.system, h.feed, p.frequency, timezone(s.tz, p.start) AS datetime, sum(h.trips)::BIGINT AS trips, sum(h.returns)::BIGINT AS "returns"
FROM trip_history h JOIN bike_systems s ON s.name = h.system JOIN periods p
  ON h.datetime >= timezone(s.tz, p.start) AND h.datetime < timezone(s.tz, p.start + p.length)
GROUP BY ALL
