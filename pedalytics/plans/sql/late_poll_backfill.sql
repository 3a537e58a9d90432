-- Polls overtaken by a newer poll of their system, with the poll before them.
WITH polls AS (
  SELECT system, datetime, min(arrived_at) AS arrived_at FROM poll_arrivals GROUP BY ALL
), placed AS (
  SELECT *,
    max(datetime) OVER (PARTITION BY system ORDER BY arrived_at
      RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING) AS newest_poll,
    lag(datetime) OVER (PARTITION BY system ORDER BY datetime) AS previous_poll
  FROM polls
)
SELECT p.system, CAST(timezone(b.tz, timezone('UTC', CAST(p.datetime AS TIMESTAMP))) AS DATE) AS day,
  p.datetime, p.arrived_at, p.newest_poll, p.previous_poll
FROM placed p JOIN bike_systems b ON b.name = p.system
WHERE p.newest_poll > p.datetime
