-- Route of each pending event by its type, compared ignoring case and trailing spaces.
WITH p AS (SELECT DISTINCT event_id, event_type, lower(rtrim(event_type)) AS t FROM inbox WHERE NOT is_processed),
r AS (
  SELECT event_id, event_type,
         CASE WHEN t = 'newinboxmessage' THEN 'process'
              WHEN t IN ('newoutboxmessage', 'processingtimesreport', 'messagedelivered', 'recognizemessage',
                         'messagereadbypartner', 'messageundelivered') THEN 'acknowledge'
              ELSE 'error' END AS route
  FROM p
)
SELECT event_id, event_type, route, CASE WHEN route = 'error' THEN 'UNKNOWN_EVENT_TYPE' END AS code FROM r
