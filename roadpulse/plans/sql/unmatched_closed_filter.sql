-- Stored events closed at or after 1900-01-01 and without a road code.
SELECT event_id FROM stored_events WHERE close_time >= TIMESTAMP '1900-01-01 00:00:00' AND tmc IS NULL
