-- Archived history elements loaded as runs (one per response, by archive time) exactly as a direct load.
WITH RECURSIVE resp AS (
  SELECT response_id, received_at AS received_at, body FROM api_responses
  WHERE endpoint = 'history' AND status = 200 AND body IS NOT NULL AND json_valid(body)
    AND json_type(body) = 'OBJECT' AND json_type(json_extract(body, '$.data')) = 'ARRAY'
),
elems AS (SELECT response_id, received_at, unnest(json_extract(body, '$.data[*]')) AS e FROM resp),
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
),
geo AS (SELECT DISTINCT hex(wkb_geometry) AS h FROM road_segments WHERE wkb_geometry IS NOT NULL),
hdr AS (
  SELECT h, le, CASE WHEN le THEN CAST('0x' || substr(substr(h, 3, 8), 7, 2)||substr(substr(h, 3, 8), 5, 2)||substr(substr(h, 3, 8), 3, 2)||substr(substr(h, 3, 8), 1, 2) AS UBIGINT) ELSE CAST('0x' || substr(h, 3, 8) AS UBIGINT) END AS gtype,
    CASE WHEN le THEN CAST('0x' || substr(substr(h, 11, 8), 7, 2)||substr(substr(h, 11, 8), 5, 2)||substr(substr(h, 11, 8), 3, 2)||substr(substr(h, 11, 8), 1, 2) AS UBIGINT) ELSE CAST('0x' || substr(h, 11, 8) AS UBIGINT) END AS cnt
  FROM (SELECT h, substr(h, 1, 2) = '01' AS le FROM geo)
),
walk(h, k, nparts, pos) AS (
  SELECT h, 0, cnt, 19 FROM hdr WHERE gtype = 5 AND cnt > 0
  UNION ALL
  SELECT h, k + 1, nparts, pos + 18 + 32 * CAST(CASE WHEN substr(h, pos, 2) = '01' THEN CAST('0x' || substr(substr(h, pos + 10, 8), 7, 2)||substr(substr(h, pos + 10, 8), 5, 2)||substr(substr(h, pos + 10, 8), 3, 2)||substr(substr(h, pos + 10, 8), 1, 2) AS UBIGINT) ELSE CAST('0x' || substr(h, pos + 10, 8) AS UBIGINT) END AS BIGINT)
  FROM walk WHERE k + 1 < nparts
),
parts AS (
  SELECT h, 0 AS k, le, 19 AS cstart, CAST(cnt AS BIGINT) AS n FROM hdr WHERE gtype = 2
  UNION ALL
  SELECT h, k, le, pos + 18 AS cstart, CAST(CASE WHEN le THEN CAST('0x' || substr(substr(h, pos + 10, 8), 7, 2)||substr(substr(h, pos + 10, 8), 5, 2)||substr(substr(h, pos + 10, 8), 3, 2)||substr(substr(h, pos + 10, 8), 1, 2) AS UBIGINT) ELSE CAST('0x' || substr(h, pos + 10, 8) AS UBIGINT) END AS BIGINT) AS n
  FROM (SELECT *, substr(h, pos, 2) = '01' AS le FROM walk)
),
vhex AS (
  SELECT p.h, p.k, g.i, p.le, substr(p.h, p.cstart + 32 * g.i, 16) AS xh, substr(p.h, p.cstart + 32 * g.i + 16, 16) AS yh
  FROM parts p, LATERAL generate_series(0, p.n - 1) AS g(i)
),
vbits AS (SELECT h, k, i, CASE WHEN le THEN CAST('0x' || substr(xh, 15, 2)||substr(xh, 13, 2)||substr(xh, 11, 2)||substr(xh, 9, 2)||substr(xh, 7, 2)||substr(xh, 5, 2)||substr(xh, 3, 2)||substr(xh, 1, 2) AS UBIGINT) ELSE CAST('0x' || xh AS UBIGINT) END AS xb, CASE WHEN le THEN CAST('0x' || substr(yh, 15, 2)||substr(yh, 13, 2)||substr(yh, 11, 2)||substr(yh, 9, 2)||substr(yh, 7, 2)||substr(yh, 5, 2)||substr(yh, 3, 2)||substr(yh, 1, 2) AS UBIGINT) ELSE CAST('0x' || yh AS UBIGINT) END AS yb FROM vhex),
pts AS (SELECT h, k, i, (CASE WHEN CAST((xb >> 52) & CAST(2047 AS UBIGINT) AS DOUBLE) = 0 THEN CAST(xb & CAST(4503599627370495 AS UBIGINT) AS DOUBLE) * pow(2.0, -1074) ELSE (1.0 + CAST(xb & CAST(4503599627370495 AS UBIGINT) AS DOUBLE) / 4503599627370496.0) * pow(2.0, CAST((xb >> 52) & CAST(2047 AS UBIGINT) AS DOUBLE) - 1023.0) END) * (CASE WHEN (xb >> 63) = CAST(1 AS UBIGINT) THEN -1.0 ELSE 1.0 END) AS x, (CASE WHEN CAST((yb >> 52) & CAST(2047 AS UBIGINT) AS DOUBLE) = 0 THEN CAST(yb & CAST(4503599627370495 AS UBIGINT) AS DOUBLE) * pow(2.0, -1074) ELSE (1.0 + CAST(yb & CAST(4503599627370495 AS UBIGINT) AS DOUBLE) / 4503599627370496.0) * pow(2.0, CAST((yb >> 52) & CAST(2047 AS UBIGINT) AS DOUBLE) - 1023.0) END) * (CASE WHEN (yb >> 63) = CAST(1 AS UBIGINT) THEN -1.0 ELSE 1.0 END) AS y FROM vbits),
segv AS (
  SELECT s.tmc, p.h, p.k, p.i, p.x, p.y
  FROM (SELECT DISTINCT tmc, hex(wkb_geometry) AS h FROM road_segments WHERE wkb_geometry IS NOT NULL) s
  JOIN pts p ON s.h = p.h
),
sbox AS (
  SELECT tmc, min(x) - (75.0 / (111320.0 * cos(radians(max(abs(y)))))) AS xmin, min(y) - (75.0 / 111320.0) AS ymin,
    max(x) + (75.0 / (111320.0 * cos(radians(max(abs(y)))))) AS xmax, max(y) + (75.0 / 111320.0) AS ymax
  FROM segv GROUP BY tmc
),
pairs AS (
  SELECT a.tmc, a.x AS x1, a.y AS y1, coalesce(b.x, a.x) AS x2, coalesce(b.y, a.y) AS y2
  FROM segv a LEFT JOIN segv b ON a.tmc = b.tmc AND a.h = b.h AND a.k = b.k AND b.i = a.i + 1
  WHERE b.i IS NOT NULL OR (a.i = 0 AND NOT EXISTS (SELECT 1 FROM segv c WHERE c.tmc = a.tmc AND c.h = a.h AND c.k = a.k AND c.i = 1))
),
edges AS (
  SELECT tmc, ax, ay, qx - ax AS dx, qy - ay AS dy, (qx - ax) * (qx - ax) + (qy - ay) * (qy - ay) AS l2
  FROM (SELECT tmc,
    CASE WHEN x1 < x2 OR (x1 = x2 AND y1 <= y2) THEN x1 ELSE x2 END AS ax,
    CASE WHEN x1 < x2 OR (x1 = x2 AND y1 <= y2) THEN y1 ELSE y2 END AS ay,
    CASE WHEN x1 < x2 OR (x1 = x2 AND y1 <= y2) THEN x2 ELSE x1 END AS qx,
    CASE WHEN x1 < x2 OR (x1 = x2 AND y1 <= y2) THEN y2 ELSE y1 END AS qy
  FROM pairs)
),
ev AS (SELECT event_id, point_geom.x AS px, point_geom.y AS py FROM merged
  WHERE point_geom IS NOT NULL AND close_time IS NOT NULL AND tmc IS NULL),
ebox AS (
  SELECT event_id, px, py, px - (75.0 / (111320.0 * cos(radians(abs(py))))) AS xmin, py - (75.0 / 111320.0) AS ymin,
    px + (75.0 / (111320.0 * cos(radians(abs(py))))) AS xmax, py + (75.0 / 111320.0) AS ymax
  FROM ev
),
cand AS (
  SELECT e.event_id, s.tmc, e.px, e.py FROM ebox e JOIN sbox s
  ON e.xmin <= s.xmax AND e.xmax >= s.xmin AND e.ymin <= s.ymax AND e.ymax >= s.ymin
),
dist AS (
  SELECT event_id, tmc, sqrt(min(ex * ex + ey * ey)) AS distance FROM (
    SELECT event_id, tmc, rx - t * dx AS ex, ry - t * dy AS ey FROM (
      SELECT c.event_id, c.tmc, c.px - ed.ax AS rx, c.py - ed.ay AS ry, ed.dx, ed.dy,
        CASE WHEN ed.l2 = 0 THEN 0.0 ELSE least(1.0, greatest(0.0, ((c.px - ed.ax) * ed.dx + (c.py - ed.ay) * ed.dy) / ed.l2)) END AS t
      FROM cand c JOIN edges ed ON c.tmc = ed.tmc
    )
  ) GROUP BY event_id, tmc
),
nearest AS (
  SELECT event_id, min(tmc) AS tmc, any_value(distance) AS distance, count(DISTINCT tmc) AS tied FROM (
    SELECT *, min(distance) OVER (PARTITION BY event_id) AS least_d FROM dist
  ) WHERE distance = least_d GROUP BY event_id
),
loaded AS (
  SELECT m.event_id, m.event_type, m.facility, m.creation, m.open_time, m.close_time, m.duration, m.description, m.from_city, m.from_count, m.to_city, m.state, m.from_mile_marker, m.to_mile_marker, m.latitude, m.longitude, m.event_category, m.point_geom, coalesce(m.tmc, n.tmc) AS tmc
  FROM merged m LEFT JOIN nearest n ON m.event_id = n.event_id
)
SELECT * FROM loaded
