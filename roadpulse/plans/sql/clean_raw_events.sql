-- Typed, categorised and pointed records of accepted runs, repeats kept.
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
),
taxonomy AS (
  SELECT event_type AS tkey, arg_max(event_category, entry_no) AS tcat
  FROM event_types GROUP BY event_type
),
clean AS (
  SELECT id AS event_id,
         eventType AS event_type,
         facility AS facility,
         CAST(replace(startDateTime, 'T', ' ') AS TIMESTAMP) AS creation,
         CAST(replace(lastUpdate, 'T', ' ') AS TIMESTAMP) AS open_time,
         CAST(replace(manualCloseDate, 'T', ' ') AS TIMESTAMP) AS close_time,
         eventDuration AS duration,
         summaryDescription AS description,
         FromCity AS from_city,
         county AS from_count,
         ToCity AS to_city,
         state AS state,
         CAST(PrimaryMarker AS DOUBLE) AS from_mile_marker,
         CAST(secondaryMarker AS DOUBLE) AS to_mile_marker,
         CAST(pointLAT AS DOUBLE) AS latitude, CAST(pointLON AS DOUBLE) AS longitude,
         coalesce(tx.tcat, 'other') AS event_category, batch_id, fetched_at
  FROM marked m LEFT JOIN taxonomy tx ON lower(m.eventType) = tx.tkey
  WHERE m.batch_id NOT IN (SELECT batch_id FROM runs WHERE bad_records > 0)
),
cleaned AS (
  SELECT event_id, event_type, facility, creation, open_time, close_time, duration, description, from_city, from_count, to_city, state, from_mile_marker, to_mile_marker, latitude, longitude, event_category,
         CASE WHEN latitude IS NOT NULL AND longitude IS NOT NULL AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
              THEN {'x': longitude, 'y': latitude} END AS point_geom,
         CAST(NULL AS VARCHAR) AS tmc, batch_id, fetched_at
  FROM clean
)
SELECT * FROM cleaned
