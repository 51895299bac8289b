-- Newest stored last-update time as text, fraction dropped.
SELECT strftime(max(open_time), '%Y-%m-%d %H:%M:%S') AS watermark FROM stored_events
