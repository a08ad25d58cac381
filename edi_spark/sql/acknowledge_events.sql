-- Pending events of the six acknowledged types, completed with no other effect.
SELECT DISTINCT event_id, event_type, 'acknowledged' AS outcome, true AS is_processed
FROM inbox
WHERE NOT is_processed
  AND lower(rtrim(event_type)) IN ('newoutboxmessage', 'processingtimesreport', 'messagedelivered',
                                   'recognizemessage', 'messagereadbypartner', 'messageundelivered')
