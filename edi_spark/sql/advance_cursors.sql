-- Each mailbox's cursor moved to the LastEventId of its newest good event page.
WITH r AS (SELECT DISTINCT * FROM responses),
good AS (
  SELECT lower(trim(box_id, E' \t\n\r')) AS box_key, fetched_at, response_id,
         json_extract_string(body, '$.LastEventId') AS last_id
  FROM r
  WHERE kind = 'events' AND http_status = 200 AND json_valid(body)
    AND json_type(CAST(body AS JSON)) = 'OBJECT' AND json_type(body, '$.Events') = 'ARRAY'
    AND json_type(body, '$.LastEventId') = 'VARCHAR'
),
newest AS (
  SELECT box_key, arg_max(last_id, (fetched_at, response_id)) AS new_cursor
  FROM good WHERE last_id <> '' GROUP BY box_key
)
SELECT b.box_id, coalesce(n.new_cursor, b.last_event_id) AS last_event_id
FROM boxes AS b LEFT JOIN newest AS n ON lower(trim(b.box_id, E' \t\n\r')) = n.box_key
