-- Exact empty strings become NULL in all sixteen feed fields.
SELECT nullif(id, '') AS id, nullif(eventType, '') AS eventType, nullif(facility, '') AS facility, nullif(startDateTime, '') AS startDateTime, nullif(lastUpdate, '') AS lastUpdate, nullif(manualCloseDate, '') AS manualCloseDate, nullif(eventDuration, '') AS eventDuration, nullif(summaryDescription, '') AS summaryDescription, nullif(FromCity, '') AS FromCity, nullif(county, '') AS county, nullif(ToCity, '') AS ToCity, nullif(state, '') AS state, nullif(PrimaryMarker, '') AS PrimaryMarker, nullif(secondaryMarker, '') AS secondaryMarker, nullif(pointLAT, '') AS pointLAT, nullif(pointLON, '') AS pointLON, batch_id
FROM raw_events
