-- Per linked document type: GTIN identifier type, note type and note object type.
SELECT t.doc_type, s.gtin_identifier_type, s.log_note_type, o.object_type_id
FROM (SELECT DISTINCT doc_type FROM sent_messages WHERE doc_type IS NOT NULL) AS t
CROSS JOIN settings AS s
LEFT JOIN (
  SELECT lower(trim(doc_type, E' \t\n\r')) AS k, min(object_type_id) AS object_type_id FROM object_types GROUP BY 1
) AS o ON lower(trim(t.doc_type, E' \t\n\r')) = o.k
