-- Loaded events per weekday (1 = Sunday) and hour of start, per category.
SELECT CAST(dayofweek(creation) + 1 AS INTEGER) AS weekday, CAST(hour(creation) AS INTEGER) AS hour, event_category,
  count(*) AS events
FROM loaded WHERE creation IS NOT NULL GROUP BY 1, 2, 3
