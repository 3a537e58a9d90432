-- Station table refreshed from each system's latest station_information and station_status documents.
WITH docs AS (
  SELECT system, feed_name, fetched_at, payload FROM feed_docs
  WHERE http_status = 200 AND json_valid(payload) AND json_type(payload::JSON) = 'OBJECT'
), info_docs AS (
  SELECT system, fetched_at,
         coalesce(CASE WHEN json_type(payload::JSON, '$.data.stations') = 'ARRAY' THEN json_extract(payload, '$.data.stations') END,
                  CASE WHEN json_type(payload::JSON, '$.stations') = 'ARRAY' THEN json_extract(payload, '$.stations') END) AS arr
  FROM docs WHERE feed_name = 'station_information'
), info_latest AS (SELECT system, arg_max(arr, fetched_at) AS arr FROM info_docs WHERE arr IS NOT NULL GROUP BY system),
status_latest AS (
  SELECT system, arg_max(json_extract(payload, '$.data.stations'), fetched_at) AS arr FROM docs
  WHERE feed_name = 'station_status' AND json_type(payload::JSON, '$.data.stations') = 'ARRAY' GROUP BY system
), info AS (
  SELECT system, unnest(from_json(arr, '["JSON"]')) AS s, generate_subscripts(from_json(arr, '["JSON"]'), 1) AS pos
  FROM info_latest
), listed AS (
  SELECT system, station_id, name, lat, lon FROM (
    SELECT system, s->>'station_id' AS station_id, s->>'name' AS name, (s->>'lat')::DOUBLE AS lat,
           (s->>'lon')::DOUBLE AS lon,
           row_number() OVER (PARTITION BY system, s->>'station_id' ORDER BY pos) AS n
    FROM info) WHERE n = 1
), disabled AS (
  SELECT DISTINCT system, s->>'station_id' AS station_id
  FROM (SELECT system, unnest(from_json(arr, '["JSON"]')) AS s FROM status_latest)
  WHERE lower(trim(s->>'is_renting')) IN ('0', 'false')
), refreshed AS (SELECT system FROM info_latest JOIN status_latest USING (system)),
changed AS (
  SELECT system, station_id, name, lat, lon, true AS active FROM listed WHERE system IN (SELECT system FROM refreshed)
  UNION ALL
  SELECT p.system, p.station_id, p.name, p.lat, p.lon, false FROM station_list p
  WHERE p.system IN (SELECT system FROM refreshed)
    AND NOT EXISTS (SELECT 1 FROM listed l WHERE l.system = p.system AND l.station_id = p.station_id)
)
SELECT c.system, c.station_id, c.name, c.lat, c.lon,
       c.active AND NOT EXISTS (SELECT 1 FROM disabled d WHERE d.system = c.system AND d.station_id = c.station_id) AS active
FROM changed c
UNION ALL
SELECT system, station_id, name, lat, lon, active FROM station_list WHERE system NOT IN (SELECT system FROM refreshed)
