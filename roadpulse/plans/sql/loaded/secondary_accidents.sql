-- Loaded accidents within two miles of an earlier event of the same road that was still open.
, placed AS (
  SELECT event_id, event_category, facility, creation, close_time,
         radians(point_geom.y) AS lat, radians(point_geom.x) AS lon
  FROM loaded WHERE creation IS NOT NULL AND facility IS NOT NULL AND point_geom IS NOT NULL
),
pairs AS (
  SELECT a.event_id, e.event_id AS primary_event_id, e.event_category AS primary_category, e.creation,
         (epoch_us(a.creation) - epoch_us(e.creation)) / 60000000.0 AS minutes_after,
         2 * 6371008.8 * asin(least(1, sqrt(sin((a.lat - e.lat) / 2) ** 2
           + cos(a.lat) * cos(e.lat) * sin((a.lon - e.lon) / 2) ** 2))) AS metres
  FROM placed a JOIN placed e ON e.facility = a.facility AND e.creation < a.creation
    AND (e.close_time IS NULL OR e.close_time > a.creation)
  WHERE a.event_category = 'accident'
)
SELECT event_id, primary_event_id, primary_category, minutes_after, metres, open_events
FROM (SELECT *, count(*) OVER (PARTITION BY event_id) AS open_events,
             row_number() OVER (PARTITION BY event_id ORDER BY creation DESC, primary_event_id) AS place
      FROM pairs WHERE metres <= 3218.688)
WHERE place = 1
