-- Each distinct landed response labelled by transport result and HTTP status.
SELECT DISTINCT response_id, kind, box_id, message_id, attempt, http_status,
       CASE WHEN transport_error IS NOT NULL OR http_status IS NULL THEN 'transport_error'
            WHEN http_status = 200 THEN 'ok'
            WHEN http_status = 401 AND attempt = 1 THEN 'reauth'
            ELSE 'failed' END AS triage
FROM responses
