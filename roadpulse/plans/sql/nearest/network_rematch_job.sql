-- Every closed stored event with the nearest segment, whatever code it held; all others without a code.
SELECT s.* REPLACE (CASE WHEN s.close_time IS NOT NULL THEN n.tmc END AS tmc)
FROM stored_events s LEFT JOIN nearest n ON s.event_id = n.event_id
