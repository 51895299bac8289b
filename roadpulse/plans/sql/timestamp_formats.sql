-- Start time in dash, slash and stamp text, and the slash text parsed back.
SELECT event_id, strftime(creation, '%Y-%m-%d %H:%M:%S') AS dash_text,
  strftime(creation, '%Y/%m/%d %H:%M:%S') AS slash_text, strftime(creation, '%Y%m%dT%H%M%S') AS stamp_text,
  strptime(strftime(creation, '%Y/%m/%d %H:%M:%S'), '%Y/%m/%d %H:%M:%S') AS parsed
FROM stored_events
