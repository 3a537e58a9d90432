-- Usage log: data requests with an active key, its id and the cleaned query string.
WITH parsed AS (
  SELECT r.*,
         list_transform(list_filter(string_split(r.query_string, '&'), lambda p: length(p) > 0),
           lambda p: {'name': url_decode(replace(split_part(p, '=', 1), '+', ' ')),
                      'value': CASE WHEN strpos(p, '=') > 0
                                    THEN url_decode(replace(p[strpos(p, '=') + 1:], '+', ' ')) ELSE '' END}) AS pairs
  FROM api_requests r
  WHERE r.endpoint NOT IN ('/', '/status', '/favicon.ico', '/tests', '/systems', '/stations', '/vehicles', '/request-key')
    AND NOT starts_with(r.endpoint, '/admin')
), keyed AS (
  SELECT p.*, list_filter(pairs, lambda x: x.name = 'key')[1].value AS k,
         list_filter(pairs, lambda x: x.name <> 'key' AND x.value <> '') AS kept
  FROM parsed p
), named AS (
  SELECT k2.*, list_transform(kept, lambda x: x.name) AS names FROM keyed k2
), firsts AS (
  SELECT n.*, list_filter(names, lambda x, i: list_position(names, x) = i) AS uniq FROM named n
)
SELECT f.id, f.ts, a.id AS key_id, f.endpoint,
       array_to_string(list_transform(f.uniq, lambda nm:
         replace(url_encode(nm), '%20', '+') || '=' ||
         replace(url_encode(list_filter(f.kept, lambda x: x.name = nm)[-1].value), '%20', '+')), '&') AS query_str,
       f.status_code, f.response_ms
FROM firsts f JOIN api_keys a ON a.key = f.k AND a.active
