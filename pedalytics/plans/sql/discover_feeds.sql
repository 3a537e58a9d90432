-- Feed URLs from each system's latest successful discovery document; the first entry of a name wins.
WITH d AS (
  SELECT system, fetched_at, payload FROM feed_docs
  WHERE feed_name = 'gbfs' AND http_status = 200 AND json_valid(payload) AND json_type(payload::JSON) = 'OBJECT'
), latest AS (SELECT system, arg_max(payload, fetched_at) AS payload FROM d GROUP BY system),
lists AS (
  SELECT system,
         CASE WHEN json_extract(payload, '$.data.en') IS NOT NULL AND json_type(payload::JSON, '$.data.en') <> 'NULL'
              THEN json_extract(payload, '$.data.en.feeds') ELSE json_extract(payload, '$.data.feeds') END AS feeds
  FROM latest
), e AS (
  SELECT system, unnest(from_json(feeds, '["JSON"]')) AS f, generate_subscripts(from_json(feeds, '["JSON"]'), 1) AS pos
  FROM lists WHERE json_type(feeds) = 'ARRAY'
)
SELECT system, f->>'name' AS feed_name, arg_min(f->>'url', pos) AS url
FROM e
WHERE f->>'name' IN ('station_status', 'station_information', 'system_information', 'free_bike_status',
                     'vehicle_status', 'vehicle_types')
GROUP BY ALL
