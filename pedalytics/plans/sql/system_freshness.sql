-- Staleness of each system at 2024-11-04 00:00 UTC, and whether the fleet is live.
WITH l AS (
  SELECT b.name AS system, max(r.polled_at) FILTER (WHERE r.ok) AS latest_update
  FROM bike_systems b LEFT JOIN poll_results r ON r.system = b.name GROUP BY b.name
), s AS (
  SELECT *, latest_update IS NULL OR TIMESTAMPTZ '2024-11-04 00:00:00+00' - latest_update > INTERVAL 15 MINUTES AS stale FROM l
)
SELECT system, latest_update, stale, coalesce(bool_or(NOT stale) OVER (), false) AS fleet_active,
       max(latest_update) OVER () AS newest_update
FROM s
