-- Per API key: totals, last-7-day count and last use, from the attributed requests.
WITH firsts AS (
  SELECT r.*, list_filter(string_split(r.query_string, '&'), lambda x: starts_with(x, 'key='))[1] AS key_part
  FROM api_requests r
), usage AS (
  SELECT f.id, f.ts, k.id AS key_id FROM firsts f
  JOIN api_keys k ON k.key = url_decode(replace(substr(f.key_part, 5), '+', ' ')) AND k.active
  WHERE f.endpoint NOT IN ('/', '/status', '/favicon.ico', '/tests', '/systems', '/stations', '/vehicles', '/request-key')
    AND NOT starts_with(f.endpoint, '/admin')
)
SELECT k.id, k.name, k.email, k.description, k.created, k.active,
       count(u.id)::BIGINT AS total_requests,
       count(u.id) FILTER (WHERE u.ts >= TIMESTAMPTZ '2024-10-28 06:00:00+00')::BIGINT AS requests_7d,
       max(u.ts) AS last_seen
FROM api_keys k LEFT JOIN usage u ON u.key_id = k.id GROUP BY ALL
