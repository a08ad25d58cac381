-- Per mailbox and call kind: calls by triage label, second attempts, bad bodies and the last success.
WITH r AS (SELECT DISTINCT * FROM responses),
t AS (
  SELECT lower(trim(box_id, E' \t\n\r')) AS box_id, kind, attempt, fetched_at,
         CASE WHEN transport_error IS NOT NULL OR http_status IS NULL THEN 'transport_error'
              WHEN http_status = 200 THEN 'ok'
              WHEN http_status = 401 AND attempt = 1 THEN 'reauth'
              ELSE 'failed' END AS triage,
         http_status = 200 AND (body IS NULL OR NOT json_valid(body) OR json_type(CAST(body AS JSON)) <> 'OBJECT') AS bad
  FROM r
)
SELECT box_id, kind,
       count(*) AS calls,
       count(*) FILTER (WHERE triage = 'ok') AS ok,
       count(*) FILTER (WHERE triage = 'reauth') AS reauth,
       count(*) FILTER (WHERE triage = 'failed') AS failed,
       count(*) FILTER (WHERE triage = 'transport_error') AS transport_error,
       count(*) FILTER (WHERE attempt = 2) AS second_attempts,
       count(*) FILTER (WHERE triage = 'ok' AND coalesce(bad, false)) AS bad_bodies,
       max(fetched_at) FILTER (WHERE triage = 'ok') AS last_ok_at
FROM t
GROUP BY box_id, kind
