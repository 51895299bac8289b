-- Delivered records and events against stored events per calendar month.
WITH starts AS (
  SELECT id, batch_id, fetched_at, CASE WHEN (regexp_full_match(startDateTime, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?') AND try_strptime(substr(startDateTime, 1, 10) || ' ' || substr(startDateTime, 12, 8), '%Y-%m-%d %H:%M:%S') IS NOT NULL) THEN CAST(replace(startDateTime, 'T', ' ') AS TIMESTAMP) END AS st
  FROM raw_events
),
r AS (SELECT year(st) AS y, month(st) AS m, count(*) AS records, count(DISTINCT id) AS raw_events
  FROM starts WHERE st IS NOT NULL GROUP BY 1, 2),
s AS (SELECT year(creation) AS y, month(creation) AS m, count(*) AS stored FROM stored_events
  WHERE creation IS NOT NULL GROUP BY 1, 2)
SELECT CAST(coalesce(r.y, s.y) AS INTEGER) AS year, CAST(coalesce(r.m, s.m) AS INTEGER) AS month,
  coalesce(r.records, 0) AS records, coalesce(r.raw_events, 0) AS raw_events, coalesce(s.stored, 0) AS stored
FROM r FULL OUTER JOIN s ON r.y = s.y AND r.m = s.m
