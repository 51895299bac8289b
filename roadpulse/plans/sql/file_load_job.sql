-- Saved live responses merged into the stored table with categories from stored history, no matching.
WITH resp AS (
  SELECT response_id, received_at AS received_at, body FROM api_responses
  WHERE endpoint = 'live' AND body IS NOT NULL AND json_valid(body)
    AND json_type(body) = 'OBJECT' AND json_type(json_extract(body, '$.list')) = 'ARRAY'
),
elems AS (SELECT response_id, received_at, unnest(json_extract(body, '$.list[*]')) AS e FROM resp),
raw_src AS (
  SELECT CASE WHEN json_type(e) = 'OBJECT' THEN json_extract_string(e, '$.id') END AS id,
    CASE WHEN json_type(e) = 'OBJECT' THEN json_extract_string(e, '$.eventType') END AS eventType,
    CASE WHEN json_type(e) = 'OBJECT' THEN json_extract_string(e, '$.facility') END AS facility,
    CASE WHEN json_type(e) = 'OBJECT' THEN json_extract_string(e, '$.startDateTime') END AS startDateTime,
    CASE WHEN json_type(e) = 'OBJECT' THEN json_extract_string(e, '$.lastUpdate') END AS lastUpdate,
    CASE WHEN json_type(e) = 'OBJECT' THEN json_extract_string(e, '$.manualCloseDate') END AS manualCloseDate,
    CASE WHEN json_type(e) = 'OBJECT' THEN json_extract_string(e, '$.eventDuration') END AS eventDuration,
    CASE WHEN json_type(e) = 'OBJECT' THEN json_extract_string(e, '$.summaryDescription') END AS summaryDescription,
    CASE WHEN json_type(e) = 'OBJECT' THEN json_extract_string(e, '$.FromCity') END AS FromCity,
    CASE WHEN json_type(e) = 'OBJECT' THEN json_extract_string(e, '$.county') END AS county,
    CASE WHEN json_type(e) = 'OBJECT' THEN json_extract_string(e, '$.ToCity') END AS ToCity,
    CASE WHEN json_type(e) = 'OBJECT' THEN json_extract_string(e, '$.state') END AS state,
    CASE WHEN json_type(e) = 'OBJECT' THEN json_extract_string(e, '$.PrimaryMarker') END AS PrimaryMarker,
    CASE WHEN json_type(e) = 'OBJECT' THEN json_extract_string(e, '$.secondaryMarker') END AS secondaryMarker,
    CASE WHEN json_type(e) = 'OBJECT' THEN json_extract_string(e, '$.pointLAT') END AS pointLAT,
    CASE WHEN json_type(e) = 'OBJECT' THEN json_extract_string(e, '$.pointLON') END AS pointLON,
    response_id AS batch_id, received_at AS fetched_at
  FROM elems
),
e2n AS (
  SELECT nullif(id, '') AS id, nullif(eventType, '') AS eventType, nullif(facility, '') AS facility, nullif(startDateTime, '') AS startDateTime, nullif(lastUpdate, '') AS lastUpdate, nullif(manualCloseDate, '') AS manualCloseDate, nullif(eventDuration, '') AS eventDuration, nullif(summaryDescription, '') AS summaryDescription, nullif(FromCity, '') AS FromCity, nullif(county, '') AS county, nullif(ToCity, '') AS ToCity, nullif(state, '') AS state, nullif(PrimaryMarker, '') AS PrimaryMarker, nullif(secondaryMarker, '') AS secondaryMarker, nullif(pointLAT, '') AS pointLAT, nullif(pointLON, '') AS pointLON, batch_id, fetched_at
  FROM raw_src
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
hist AS (
  SELECT event_type, event_category, count(*) AS n FROM stored_events
  WHERE event_type IS NOT NULL AND event_category IS NOT NULL AND event_category <> 'null'
  GROUP BY event_type, event_category
),
chosen AS (
  SELECT event_type AS htype, event_category AS hcat FROM (
    SELECT *, row_number() OVER (PARTITION BY event_type ORDER BY n DESC, event_category) AS rn FROM hist
  ) WHERE rn = 1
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
         hc.hcat AS event_category, batch_id, fetched_at
  FROM marked m LEFT JOIN chosen hc ON m.eventType = hc.htype
  WHERE m.batch_id NOT IN (SELECT batch_id FROM runs WHERE bad_records > 0)
),
cleaned AS (
  SELECT event_id, event_type, facility, creation, open_time, close_time, duration, description, from_city, from_count, to_city, state, from_mile_marker, to_mile_marker, latitude, longitude, event_category,
         CASE WHEN latitude IS NOT NULL AND longitude IS NOT NULL AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
              THEN {'x': longitude, 'y': latitude} END AS point_geom,
         CAST(NULL AS VARCHAR) AS tmc, batch_id, fetched_at
  FROM clean
),
dedup AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY fetched_at DESC, batch_id DESC, open_time DESC NULLS LAST, event_type DESC NULLS LAST, facility DESC NULLS LAST, creation DESC NULLS LAST, close_time DESC NULLS LAST, duration DESC NULLS LAST, description DESC NULLS LAST, from_city DESC NULLS LAST, from_count DESC NULLS LAST, to_city DESC NULLS LAST, state DESC NULLS LAST, from_mile_marker DESC NULLS LAST, to_mile_marker DESC NULLS LAST, latitude DESC NULLS LAST, longitude DESC NULLS LAST, event_category DESC NULLS LAST, point_geom DESC NULLS LAST) AS rn
    FROM cleaned
  ) WHERE rn = 1
),
merged AS (
  SELECT coalesce(b.event_id, s.event_id) AS event_id,
         CASE WHEN b.event_id IS NOT NULL THEN b.event_type ELSE s.event_type END AS event_type,
         CASE WHEN b.event_id IS NOT NULL THEN b.facility ELSE s.facility END AS facility,
         CASE WHEN b.event_id IS NOT NULL THEN b.creation ELSE s.creation END AS creation,
         CASE WHEN b.event_id IS NOT NULL THEN b.open_time ELSE s.open_time END AS open_time,
         CASE WHEN b.event_id IS NOT NULL THEN b.close_time ELSE s.close_time END AS close_time,
         CASE WHEN b.event_id IS NOT NULL THEN b.duration ELSE s.duration END AS duration,
         CASE WHEN b.event_id IS NOT NULL THEN b.description ELSE s.description END AS description,
         CASE WHEN b.event_id IS NOT NULL THEN b.from_city ELSE s.from_city END AS from_city,
         CASE WHEN b.event_id IS NOT NULL THEN b.from_count ELSE s.from_count END AS from_count,
         CASE WHEN b.event_id IS NOT NULL THEN b.to_city ELSE s.to_city END AS to_city,
         CASE WHEN b.event_id IS NOT NULL THEN b.state ELSE s.state END AS state,
         CASE WHEN b.event_id IS NOT NULL THEN b.from_mile_marker ELSE s.from_mile_marker END AS from_mile_marker,
         CASE WHEN b.event_id IS NOT NULL THEN b.to_mile_marker ELSE s.to_mile_marker END AS to_mile_marker,
         CASE WHEN b.event_id IS NOT NULL THEN b.latitude ELSE s.latitude END AS latitude,
         CASE WHEN b.event_id IS NOT NULL THEN b.longitude ELSE s.longitude END AS longitude,
         CASE WHEN b.event_id IS NOT NULL THEN b.event_category ELSE s.event_category END AS event_category,
         CASE WHEN b.event_id IS NOT NULL THEN b.point_geom ELSE s.point_geom END AS point_geom,
         s.tmc AS tmc
  FROM stored_events s FULL OUTER JOIN dedup b ON s.event_id = b.event_id
)
SELECT * FROM merged
