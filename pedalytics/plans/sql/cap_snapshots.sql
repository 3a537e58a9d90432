-- Rows of each system's newest 20 polls, with the number of older polls.
WITH polls AS (
  SELECT system, datetime, dense_rank() OVER (PARTITION BY system ORDER BY datetime DESC) AS r,
         count(*) OVER (PARTITION BY system) AS n
  FROM (SELECT DISTINCT system, datetime FROM station_polls)
)
SELECT p.*, greatest(polls.n - 20, 0)::INT AS dropped_polls
FROM station_polls p JOIN polls USING (system, datetime) WHERE polls.r <= 20
