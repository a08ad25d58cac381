-- Successful responses: is the body one JSON object, and if not, why.
WITH r AS (SELECT DISTINCT response_id, kind, body FROM responses WHERE http_status = 200),
q AS (
  SELECT response_id, kind,
         CASE WHEN body IS NULL OR trim(body, E' \t\n\r') = '' THEN 'empty'
              WHEN NOT json_valid(body) THEN 'malformed'
              WHEN json_type(CAST(body AS JSON)) <> 'OBJECT' THEN 'not_object' END AS reason
  FROM r
)
SELECT response_id, kind, reason IS NULL AS good, reason FROM q
