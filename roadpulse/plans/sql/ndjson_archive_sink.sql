-- Every delivered record's sixteen feed fields, unchanged.
SELECT id, eventType, facility, startDateTime, lastUpdate, manualCloseDate, eventDuration, summaryDescription, FromCity, county, ToCity, state, PrimaryMarker, secondaryMarker, pointLAT, pointLON FROM raw_events
