-- Polls, failures, untracked polls and the largest backlog per system, feed and local day.
SELECT r.system, r.feed, timezone(b.tz, date_trunc('day', timezone(b.tz, r.polled_at))) AS datetime,
       count(r.ok)::BIGINT AS polls, count(*) FILTER (WHERE r.ok = false)::BIGINT AS failures,
       count(*) FILTER (WHERE r.ok IS NULL)::BIGINT AS untracked, max(r.cap_dropped)::INT AS max_cap_dropped
FROM poll_results r JOIN bike_systems b ON r.system = b.name GROUP BY ALL
