-- Loaded events per road segment and per mile, for every code in the network.
, segs AS (SELECT tmc, max(miles) AS miles FROM road_segments GROUP BY tmc),
counts AS (SELECT tmc, count(*) AS events FROM loaded WHERE tmc IS NOT NULL GROUP BY tmc)
SELECT s.tmc, s.miles, coalesce(c.events, 0) AS events,
  CASE WHEN s.miles IS NULL OR s.miles = 0 THEN NULL ELSE coalesce(c.events, 0) / s.miles END AS events_per_mile
FROM segs s LEFT JOIN counts c ON s.tmc = c.tmc
