-- Fields of every successful system_information document.
SELECT system, fetched_at, payload->'data'->>'system_id' AS system_id, payload->'data'->>'name' AS name,
       payload->'data'->>'timezone' AS timezone, payload->'data'->>'language' AS language,
       payload->'data'->>'operator' AS operator
FROM feed_docs
WHERE feed_name = 'system_information' AND http_status = 200 AND json_valid(payload)
  AND json_type(payload::JSON) = 'OBJECT' AND json_type(payload::JSON, '$.data') = 'OBJECT'
