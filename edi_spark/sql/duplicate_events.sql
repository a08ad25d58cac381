-- Events stored or landed more than once, with copy counts.
WITH r AS (SELECT DISTINCT * FROM responses),
good AS (
  SELECT response_id, fetched_at, body FROM r
  WHERE kind = 'events' AND http_status = 200 AND json_valid(body)
    AND json_type(CAST(body AS JSON)) = 'OBJECT' AND json_type(body, '$.Events') = 'ARRAY'
),
items AS (
  SELECT response_id, fetched_at, pos, json_extract(body, '$.Events[' || pos || ']') AS e
  FROM good, range(CAST(json_array_length(body, '$.Events') AS BIGINT)) AS t(pos)
),
shredded AS (
  SELECT response_id, pos, fetched_at, json_extract_string(e, '$.EventId') AS event_id FROM items
  WHERE json_type(e) = 'OBJECT' AND json_type(e, '$.EventId') = 'VARCHAR' AND json_extract_string(e, '$.EventId') <> ''
),
pages AS (
  SELECT event_id, count(*) AS page_copies, min(fetched_at) AS first_fetched_at
  FROM (SELECT DISTINCT event_id, response_id, pos, fetched_at FROM shredded) GROUP BY event_id
),
stored AS (SELECT event_id, count(*) AS inbox_copies FROM inbox GROUP BY event_id)
SELECT coalesce(s.event_id, p.event_id) AS event_id,
       coalesce(s.inbox_copies, 0) AS inbox_copies,
       coalesce(p.page_copies, 0) AS page_copies,
       p.first_fetched_at
FROM stored AS s FULL OUTER JOIN pages AS p ON s.event_id = p.event_id
WHERE coalesce(s.inbox_copies, 0) + coalesce(p.page_copies, 0) >= 2
