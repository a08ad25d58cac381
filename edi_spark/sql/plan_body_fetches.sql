-- Bodies still to fetch: pending supported messages with no stored document and no good landed body.
WITH p AS (
  SELECT DISTINCT event_id, box_id, event_type, document_xml, event_json FROM inbox WHERE NOT is_processed
),
c AS (
  SELECT box_id, json_extract_string(event_json, '$.EventContent.InboxMessageMeta.MessageId') AS message_id,
         json_extract_string(event_json, '$.EventContent.InboxMessageMeta.MessageFormat') AS fmt, document_xml
  FROM p
  WHERE lower(rtrim(event_type)) = 'newinboxmessage'
    AND json_type(event_json, '$.EventContent.InboxMessageMeta') = 'OBJECT'
),
todo AS (
  SELECT DISTINCT box_id, message_id FROM c
  WHERE message_id IS NOT NULL AND message_id <> '' AND document_xml IS NULL
    AND (fmt IS NULL OR lower(rtrim(fmt)) = 'edixml')
    AND NOT EXISTS (
      SELECT 1 FROM responses AS r
      WHERE r.kind = 'body' AND r.http_status = 200 AND lower(r.box_id) = lower(c.box_id) AND r.message_id = c.message_id
    )
)
SELECT box_id, message_id, '/v1/boxes/' || box_id || '/messages/' || message_id AS request_url FROM todo
