-- Station entries of every successful station_information document.
WITH d AS (
  SELECT system, fetched_at,
         coalesce(CASE WHEN json_type(payload::JSON, '$.data.stations') = 'ARRAY' THEN json_extract(payload, '$.data.stations') END,
                  CASE WHEN json_type(payload::JSON, '$.stations') = 'ARRAY' THEN json_extract(payload, '$.stations') END) AS arr
  FROM feed_docs WHERE feed_name = 'station_information' AND http_status = 200 AND json_valid(payload)
    AND json_type(payload::JSON) = 'OBJECT'
), e AS (SELECT system, fetched_at, unnest(from_json(arr, '["JSON"]')) AS s FROM d WHERE arr IS NOT NULL)
SELECT system, fetched_at, s->>'station_id' AS station_id, s->>'name' AS name,
       (s->>'lat')::DOUBLE AS lat, (s->>'lon')::DOUBLE AS lon
FROM e
