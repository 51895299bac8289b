-- Stored events started in January 2018 (end second inclusive) in state NY.
SELECT event_id FROM stored_events
WHERE creation >= TIMESTAMP '2018-01-01 00:00:00'
  AND creation < TIMESTAMP '2018-01-31 23:59:59' + INTERVAL 1 SECOND
  AND state IN ('NY')
