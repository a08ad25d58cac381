-- Unprocessed inbox events, copies collapsed.
SELECT DISTINCT event_id, box_id, party_id, event_time, event_type, event_json, document_xml
FROM inbox
WHERE NOT is_processed
