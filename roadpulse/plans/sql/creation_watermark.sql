-- Newest stored start time as text, fraction dropped.
SELECT strftime(max(creation), '%Y-%m-%d %H:%M:%S') AS watermark FROM stored_events
