-- Unbroken series of equal records per event, run by run, with the time from which each was in force.
, per_run AS (
  SELECT *, row(event_type, facility, creation, open_time, close_time, duration, description, from_city, from_count, to_city, state, from_mile_marker, to_mile_marker, latitude, longitude, event_category, point_geom) AS event_state FROM cleaned
  QUALIFY row_number() OVER (PARTITION BY event_id, fetched_at, batch_id
    ORDER BY open_time DESC NULLS LAST, event_type DESC NULLS LAST, facility DESC NULLS LAST, creation DESC NULLS LAST, close_time DESC NULLS LAST, duration DESC NULLS LAST, description DESC NULLS LAST, from_city DESC NULLS LAST, from_count DESC NULLS LAST, to_city DESC NULLS LAST, state DESC NULLS LAST, from_mile_marker DESC NULLS LAST, to_mile_marker DESC NULLS LAST, latitude DESC NULLS LAST, longitude DESC NULLS LAST, event_category DESC NULLS LAST, point_geom DESC NULLS LAST) = 1
),
marked AS (
  SELECT *, row_number() OVER runs - row_number() OVER same AS series,
    event_state IS DISTINCT FROM lag(event_state) OVER runs OR row_number() OVER runs = 1 AS starts
  FROM per_run
  WINDOW runs AS (PARTITION BY event_id ORDER BY fetched_at, batch_id),
    same AS (PARTITION BY event_id, event_state ORDER BY fetched_at, batch_id)
),
firsts AS (
  SELECT *, row_number() OVER later AS version_no, lead(fetched_at) OVER later AS valid_to FROM marked WHERE starts
  WINDOW later AS (PARTITION BY event_id ORDER BY fetched_at, batch_id)
),
lengths AS (SELECT event_id, event_state, series, count(*) AS runs FROM marked GROUP BY ALL)
SELECT f.event_id, version_no, fetched_at AS valid_from, valid_to, runs, event_type, facility, creation, open_time, close_time, duration, description, from_city, from_count, to_city, state, from_mile_marker, to_mile_marker, latitude, longitude, event_category, point_geom
FROM firsts f JOIN lengths l ON f.event_id = l.event_id AND f.series = l.series AND f.event_state IS NOT DISTINCT FROM l.event_state
