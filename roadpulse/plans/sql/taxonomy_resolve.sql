-- One category per taxonomy key, the greatest entry number winning.
SELECT event_type, arg_max(event_category, entry_no) AS event_category FROM event_types GROUP BY event_type
