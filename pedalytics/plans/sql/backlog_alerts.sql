-- BACKLOG when the cap latch sets, RECOVERED when it clears.
WITH o AS (
  SELECT *, CASE WHEN cap_dropped > 1 THEN true WHEN cap_dropped = 0 THEN false END AS signal
  FROM poll_results WHERE ok IS NOT NULL AND cap_dropped IS NOT NULL
), s AS (
  SELECT *, coalesce(last_value(signal IGNORE NULLS) OVER (PARTITION BY system, feed ORDER BY polled_at
                                                          ROWS UNBOUNDED PRECEDING), false) AS latched
  FROM o
), c AS (
  SELECT *, coalesce(lag(latched) OVER (PARTITION BY system, feed ORDER BY polled_at), false) AS was FROM s
)
SELECT system, feed, polled_at, CASE WHEN latched THEN 'BACKLOG' ELSE 'RECOVERED' END AS event, cap_dropped::INT AS cap_dropped
FROM c WHERE latched <> was
