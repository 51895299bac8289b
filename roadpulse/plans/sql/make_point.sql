-- Longitude-first point rebuilt from stored coordinates, NULL when missing or out of range.
SELECT event_id,
  CASE WHEN ok THEN longitude END AS x,
  CASE WHEN ok THEN latitude END AS y
FROM (
  SELECT event_id, longitude, latitude,
    coalesce(latitude IS NOT NULL AND longitude IS NOT NULL AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180, false) AS ok
  FROM stored_events
)
