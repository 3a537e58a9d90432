-- Current vehicle types of every system, exact repeats removed.
SELECT DISTINCT * FROM (
WITH d AS (
  SELECT system, fetched_at, json_extract(payload, '$.data.vehicle_types') AS arr
  FROM feed_docs WHERE feed_name = 'vehicle_types' AND http_status = 200 AND json_valid(payload)
    AND json_type(payload::JSON) = 'OBJECT' AND json_type(payload::JSON, '$.data.vehicle_types') = 'ARRAY'
), latest AS (SELECT system, arg_max(arr, fetched_at) AS arr FROM d GROUP BY system),
e AS (SELECT system, unnest(from_json(arr, '["JSON"]')) AS v FROM latest)
SELECT system, v->>'vehicle_type_id' AS vehicle_type_id, v->>'form_factor' AS form_factor,
       v->>'propulsion_type' AS propulsion_type
FROM e
)
