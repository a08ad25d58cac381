-- The inbox with one row per event; stored copies are identical.
SELECT DISTINCT event_id, box_id, party_id, event_time, event_type, event_json, document_xml, is_processed FROM inbox
