-- The first seventeen stored columns as they come back from tab-separated text: empty text reads as NULL.
SELECT nullif(event_id, '') AS event_id, nullif(event_type, '') AS event_type, nullif(facility, '') AS facility, creation, open_time, close_time, nullif(duration, '') AS duration, nullif(description, '') AS description, nullif(from_city, '') AS from_city, nullif(from_count, '') AS from_count, nullif(to_city, '') AS to_city, nullif(state, '') AS state, from_mile_marker, to_mile_marker, latitude, longitude, nullif(event_category, '') AS event_category
FROM stored_events
