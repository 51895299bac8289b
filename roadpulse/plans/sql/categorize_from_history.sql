-- Most frequent stored category of exactly the same type (ties alphabetical), else NULL.
WITH hist AS (
  SELECT event_type, event_category, count(*) AS n FROM stored_events
  WHERE event_type IS NOT NULL AND event_category IS NOT NULL AND event_category <> 'null'
  GROUP BY event_type, event_category
),
chosen AS (
  SELECT event_type, event_category FROM (
    SELECT *, row_number() OVER (PARTITION BY event_type ORDER BY n DESC, event_category) AS rn FROM hist
  ) WHERE rn = 1
),
types AS (SELECT DISTINCT nullif(eventType, '') AS event_type FROM raw_events)
SELECT t.event_type, c.event_category
FROM types t LEFT JOIN chosen c ON t.event_type = c.event_type
