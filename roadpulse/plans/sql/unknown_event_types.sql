-- Lower-cased feed type spellings the taxonomy does not know, with record and id counts.
SELECT lower(eventType) AS event_type, count(*) AS records, count(DISTINCT id) AS events
FROM raw_events
WHERE eventType IS NOT NULL AND eventType <> ''
  AND lower(eventType) NOT IN (SELECT event_type FROM event_types)
GROUP BY lower(eventType)
