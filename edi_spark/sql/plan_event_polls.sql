-- One event-feed request per mailbox, resuming after its stored cursor.
WITH b AS (
  SELECT box_id, last_event_id,
         last_event_id IS NULL OR trim(last_event_id) = '' OR lower(trim(last_event_id)) = 'null' AS no_cursor
  FROM boxes
)
SELECT box_id,
       CASE WHEN no_cursor THEN NULL ELSE last_event_id END AS cursor,
       CASE WHEN no_cursor THEN '/v1/boxes/' || box_id || '/events'
            ELSE '/v1/boxes/' || box_id || '/events?after=' || last_event_id END AS request_url
FROM b
