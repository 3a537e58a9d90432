-- Local wall time and local bucket starts of every poll.
SELECT p.system, p.datetime, timezone(b.tz, p.datetime) AS local_time,
       p.datetime - to_microseconds(((epoch_us(timezone(b.tz, p.datetime)) % 3600000000) + 3600000000) % 3600000000) AS hour_start,
       timezone(b.tz, date_trunc('day', timezone(b.tz, p.datetime))) AS day_start,
       timezone(b.tz, date_trunc('month', timezone(b.tz, p.datetime))) AS month_start,
       timezone(b.tz, date_trunc('year', timezone(b.tz, p.datetime))) AS year_start
FROM station_polls p JOIN bike_systems b ON p.system = b.name
