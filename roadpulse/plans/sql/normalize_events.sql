-- The sixteen feed fields renamed to event-table names, values untouched.
SELECT id AS event_id, eventType AS event_type, facility, startDateTime AS creation, lastUpdate AS open_time, manualCloseDate AS close_time, eventDuration AS duration, summaryDescription AS description, FromCity AS from_city, county AS from_count, ToCity AS to_city, state, PrimaryMarker AS from_mile_marker, secondaryMarker AS to_mile_marker, pointLAT AS latitude, pointLON AS longitude, batch_id
FROM raw_events
