-- Stored types carrying at least two categories, with the one history would pick.
WITH hist AS (
  SELECT event_type, event_category, count(*) AS n FROM stored_events
  WHERE event_type IS NOT NULL AND event_category IS NOT NULL AND event_category <> 'null'
  GROUP BY event_type, event_category
),
chosen AS (
  SELECT event_type, event_category FROM (
    SELECT *, row_number() OVER (PARTITION BY event_type ORDER BY n DESC, event_category) AS rn FROM hist
  ) WHERE rn = 1
)
SELECT h.event_type, count(*) AS n_categories, list_sort(list(h.event_category)) AS categories,
       any_value(c.event_category) AS chosen
FROM hist h JOIN chosen c ON h.event_type = c.event_type
GROUP BY h.event_type HAVING count(*) >= 2
