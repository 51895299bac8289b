-- Loaded events per facility split by category.
SELECT facility, count(*) FILTER (WHERE event_category = 'accident') AS accidents,
  count(*) FILTER (WHERE event_category = 'construction') AS construction,
  count(*) FILTER (WHERE event_category = 'other') AS other, count(*) AS total
FROM loaded GROUP BY facility
