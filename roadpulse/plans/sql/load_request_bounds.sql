-- Effective bounds of load requests: missing start is the watermark, missing end the request time.
WITH wm AS (SELECT date_trunc('second', max(creation)) AS w FROM stored_events),
req AS (
  SELECT range_id, start_text, end_text,
    CASE WHEN regexp_full_match(start_text, '\d{4}-\d{1,2}-\d{1,2} \d{2}:\d{2}:\d{2}') THEN try_strptime(split_part(start_text, '-', 1) || '-' || lpad(split_part(start_text, '-', 2), 2, '0') || '-' || lpad(split_part(split_part(start_text, '-', 3), ' ', 1), 2, '0') || ' ' || split_part(start_text, ' ', 2), '%Y-%m-%d %H:%M:%S') END AS ps,
    CASE WHEN regexp_full_match(end_text, '\d{4}-\d{1,2}-\d{1,2} \d{2}:\d{2}:\d{2}') THEN try_strptime(split_part(end_text, '-', 1) || '-' || lpad(split_part(end_text, '-', 2), 2, '0') || '-' || lpad(split_part(split_part(end_text, '-', 3), ' ', 1), 2, '0') || ' ' || split_part(end_text, ' ', 2), '%Y-%m-%d %H:%M:%S') END AS pe,
    date_trunc('second', requested_at) AS ra
  FROM fetch_ranges WHERE purpose = 'load'
),
res AS (
  SELECT range_id,
    CASE WHEN start_text IS NULL THEN (SELECT w FROM wm) ELSE ps END AS s,
    CASE WHEN end_text IS NULL THEN ra ELSE pe END AS e
  FROM req
)
SELECT range_id, CASE WHEN ok THEN s END AS start, CASE WHEN ok THEN e END AS "end", ok AS valid
FROM (SELECT *, coalesce(s IS NOT NULL AND e IS NOT NULL AND s <= e, false) AS ok FROM res)
