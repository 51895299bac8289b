-- NULLs, empty strings and badly typed values per feed field.
SELECT 'id' AS field, count(*) AS total, count(*) FILTER (WHERE id IS NULL) AS nulls, count(*) FILTER (WHERE id = '') AS empties, CAST(0 AS BIGINT) AS bad FROM raw_events
UNION ALL
SELECT 'eventType' AS field, count(*) AS total, count(*) FILTER (WHERE eventType IS NULL) AS nulls, count(*) FILTER (WHERE eventType = '') AS empties, CAST(0 AS BIGINT) AS bad FROM raw_events
UNION ALL
SELECT 'facility' AS field, count(*) AS total, count(*) FILTER (WHERE facility IS NULL) AS nulls, count(*) FILTER (WHERE facility = '') AS empties, CAST(0 AS BIGINT) AS bad FROM raw_events
UNION ALL
SELECT 'startDateTime' AS field, count(*) AS total, count(*) FILTER (WHERE startDateTime IS NULL) AS nulls, count(*) FILTER (WHERE startDateTime = '') AS empties, CAST(count(*) FILTER (WHERE startDateTime <> '' AND NOT (regexp_full_match(startDateTime, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?') AND try_strptime(substr(startDateTime, 1, 10) || ' ' || substr(startDateTime, 12, 8), '%Y-%m-%d %H:%M:%S') IS NOT NULL)) AS BIGINT) AS bad FROM raw_events
UNION ALL
SELECT 'lastUpdate' AS field, count(*) AS total, count(*) FILTER (WHERE lastUpdate IS NULL) AS nulls, count(*) FILTER (WHERE lastUpdate = '') AS empties, CAST(count(*) FILTER (WHERE lastUpdate <> '' AND NOT (regexp_full_match(lastUpdate, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?') AND try_strptime(substr(lastUpdate, 1, 10) || ' ' || substr(lastUpdate, 12, 8), '%Y-%m-%d %H:%M:%S') IS NOT NULL)) AS BIGINT) AS bad FROM raw_events
UNION ALL
SELECT 'manualCloseDate' AS field, count(*) AS total, count(*) FILTER (WHERE manualCloseDate IS NULL) AS nulls, count(*) FILTER (WHERE manualCloseDate = '') AS empties, CAST(count(*) FILTER (WHERE manualCloseDate <> '' AND NOT (regexp_full_match(manualCloseDate, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?') AND try_strptime(substr(manualCloseDate, 1, 10) || ' ' || substr(manualCloseDate, 12, 8), '%Y-%m-%d %H:%M:%S') IS NOT NULL)) AS BIGINT) AS bad FROM raw_events
UNION ALL
SELECT 'eventDuration' AS field, count(*) AS total, count(*) FILTER (WHERE eventDuration IS NULL) AS nulls, count(*) FILTER (WHERE eventDuration = '') AS empties, CAST(0 AS BIGINT) AS bad FROM raw_events
UNION ALL
SELECT 'summaryDescription' AS field, count(*) AS total, count(*) FILTER (WHERE summaryDescription IS NULL) AS nulls, count(*) FILTER (WHERE summaryDescription = '') AS empties, CAST(0 AS BIGINT) AS bad FROM raw_events
UNION ALL
SELECT 'FromCity' AS field, count(*) AS total, count(*) FILTER (WHERE FromCity IS NULL) AS nulls, count(*) FILTER (WHERE FromCity = '') AS empties, CAST(0 AS BIGINT) AS bad FROM raw_events
UNION ALL
SELECT 'county' AS field, count(*) AS total, count(*) FILTER (WHERE county IS NULL) AS nulls, count(*) FILTER (WHERE county = '') AS empties, CAST(0 AS BIGINT) AS bad FROM raw_events
UNION ALL
SELECT 'ToCity' AS field, count(*) AS total, count(*) FILTER (WHERE ToCity IS NULL) AS nulls, count(*) FILTER (WHERE ToCity = '') AS empties, CAST(0 AS BIGINT) AS bad FROM raw_events
UNION ALL
SELECT 'state' AS field, count(*) AS total, count(*) FILTER (WHERE state IS NULL) AS nulls, count(*) FILTER (WHERE state = '') AS empties, CAST(0 AS BIGINT) AS bad FROM raw_events
UNION ALL
SELECT 'PrimaryMarker' AS field, count(*) AS total, count(*) FILTER (WHERE PrimaryMarker IS NULL) AS nulls, count(*) FILTER (WHERE PrimaryMarker = '') AS empties, CAST(count(*) FILTER (WHERE PrimaryMarker <> '' AND NOT regexp_full_match(PrimaryMarker, '[+-]?(\d+(\.\d*)?|\.\d+)')) AS BIGINT) AS bad FROM raw_events
UNION ALL
SELECT 'secondaryMarker' AS field, count(*) AS total, count(*) FILTER (WHERE secondaryMarker IS NULL) AS nulls, count(*) FILTER (WHERE secondaryMarker = '') AS empties, CAST(count(*) FILTER (WHERE secondaryMarker <> '' AND NOT regexp_full_match(secondaryMarker, '[+-]?(\d+(\.\d*)?|\.\d+)')) AS BIGINT) AS bad FROM raw_events
UNION ALL
SELECT 'pointLAT' AS field, count(*) AS total, count(*) FILTER (WHERE pointLAT IS NULL) AS nulls, count(*) FILTER (WHERE pointLAT = '') AS empties, CAST(count(*) FILTER (WHERE pointLAT <> '' AND NOT regexp_full_match(pointLAT, '[+-]?(\d+(\.\d*)?|\.\d+)')) AS BIGINT) AS bad FROM raw_events
UNION ALL
SELECT 'pointLON' AS field, count(*) AS total, count(*) FILTER (WHERE pointLON IS NULL) AS nulls, count(*) FILTER (WHERE pointLON = '') AS empties, CAST(count(*) FILTER (WHERE pointLON <> '' AND NOT regexp_full_match(pointLON, '[+-]?(\d+(\.\d*)?|\.\d+)')) AS BIGINT) AS bad FROM raw_events
