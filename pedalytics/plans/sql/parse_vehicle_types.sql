-- Entries of every successful vehicle_types document.
WITH d AS (
  SELECT system, fetched_at, json_extract(payload, '$.data.vehicle_types') AS arr
  FROM feed_docs WHERE feed_name = 'vehicle_types' AND http_status = 200 AND json_valid(payload)
    AND json_type(payload::JSON) = 'OBJECT'
), e AS (
  SELECT system, fetched_at, unnest(from_json(arr, '["JSON"]')) AS v FROM d WHERE json_type(arr) = 'ARRAY'
)
SELECT system, fetched_at, v->>'vehicle_type_id' AS vehicle_type_id, v->>'form_factor' AS form_factor,
       v->>'propulsion_type' AS propulsion_type
FROM e
