-- The stored event table as declared.
SELECT * FROM stored_events
