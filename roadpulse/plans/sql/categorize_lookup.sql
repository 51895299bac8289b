-- Category of each feed type spelling by lower-cased exact lookup, else other.
WITH taxonomy AS (
  SELECT event_type AS tkey, arg_max(event_category, entry_no) AS tcat
  FROM event_types GROUP BY event_type
),
types AS (SELECT DISTINCT nullif(eventType, '') AS event_type FROM raw_events)
SELECT t.event_type, coalesce(tx.tcat, 'other') AS event_category
FROM types t LEFT JOIN taxonomy tx ON lower(t.event_type) = tx.tkey
