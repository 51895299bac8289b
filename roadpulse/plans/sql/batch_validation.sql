-- Records and bad records per fetch run; a run is accepted without bad records.
WITH e2n AS (
  SELECT nullif(id, '') AS id, nullif(eventType, '') AS eventType, nullif(facility, '') AS facility, nullif(startDateTime, '') AS startDateTime, nullif(lastUpdate, '') AS lastUpdate, nullif(manualCloseDate, '') AS manualCloseDate, nullif(eventDuration, '') AS eventDuration, nullif(summaryDescription, '') AS summaryDescription, nullif(FromCity, '') AS FromCity, nullif(county, '') AS county, nullif(ToCity, '') AS ToCity, nullif(state, '') AS state, nullif(PrimaryMarker, '') AS PrimaryMarker, nullif(secondaryMarker, '') AS secondaryMarker, nullif(pointLAT, '') AS pointLAT, nullif(pointLON, '') AS pointLON, batch_id, fetched_at
  FROM raw_events
),
marked AS (
  SELECT *, (id IS NULL
      OR (startDateTime IS NOT NULL AND NOT (regexp_full_match(startDateTime, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?') AND try_strptime(substr(startDateTime, 1, 10) || ' ' || substr(startDateTime, 12, 8), '%Y-%m-%d %H:%M:%S') IS NOT NULL))
      OR (lastUpdate IS NOT NULL AND NOT (regexp_full_match(lastUpdate, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?') AND try_strptime(substr(lastUpdate, 1, 10) || ' ' || substr(lastUpdate, 12, 8), '%Y-%m-%d %H:%M:%S') IS NOT NULL))
      OR (manualCloseDate IS NOT NULL AND NOT (regexp_full_match(manualCloseDate, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?') AND try_strptime(substr(manualCloseDate, 1, 10) || ' ' || substr(manualCloseDate, 12, 8), '%Y-%m-%d %H:%M:%S') IS NOT NULL))
      OR (PrimaryMarker IS NOT NULL AND NOT regexp_full_match(PrimaryMarker, '[+-]?(\d+(\.\d*)?|\.\d+)'))
      OR (secondaryMarker IS NOT NULL AND NOT regexp_full_match(secondaryMarker, '[+-]?(\d+(\.\d*)?|\.\d+)'))
      OR (pointLAT IS NOT NULL AND NOT regexp_full_match(pointLAT, '[+-]?(\d+(\.\d*)?|\.\d+)'))
      OR (pointLON IS NOT NULL AND NOT regexp_full_match(pointLON, '[+-]?(\d+(\.\d*)?|\.\d+)'))) AS is_bad
  FROM e2n
),
runs AS (
  SELECT batch_id, max(fetched_at) AS fetched_at, count(*) AS records,
         count(*) FILTER (WHERE is_bad) AS bad_records
  FROM marked GROUP BY batch_id
)
SELECT batch_id, fetched_at, records, bad_records, bad_records = 0 AS accepted FROM runs
