-- FAILURE when a feed's consecutive failures reach 5, RECOVERED at the next success.
WITH o AS (
  SELECT *, sum(CASE WHEN ok THEN 1 ELSE 0 END) OVER (PARTITION BY system, feed ORDER BY polled_at
                                                     ROWS UNBOUNDED PRECEDING) AS oks
  FROM poll_results WHERE ok IS NOT NULL
), runs AS (
  SELECT *, CASE WHEN ok THEN 0 ELSE sum(CASE WHEN ok THEN 0 ELSE 1 END) OVER (
                   PARTITION BY system, feed, oks ORDER BY polled_at ROWS UNBOUNDED PRECEDING) END AS run
  FROM o
), flagged AS (
  SELECT *, coalesce(lag(run) OVER (PARTITION BY system, feed ORDER BY polled_at), 0) AS prev_run FROM runs
)
SELECT system, feed, polled_at,
       CASE WHEN NOT ok THEN 'FAILURE' ELSE 'RECOVERED' END AS event,
       (CASE WHEN NOT ok THEN 5 ELSE prev_run END)::INT AS failures,
       CASE WHEN NOT ok THEN error END AS error
FROM flagged WHERE (NOT ok AND run = 5) OR (ok AND prev_run >= 5)
