-- Valid requested ranges cut into calendar-month windows with exact outer bounds.
WITH ranges AS (
  SELECT range_id, CASE WHEN regexp_full_match(start_text, '\d{4}-\d{1,2}-\d{1,2} \d{2}:\d{2}:\d{2}') THEN try_strptime(split_part(start_text, '-', 1) || '-' || lpad(split_part(start_text, '-', 2), 2, '0') || '-' || lpad(split_part(split_part(start_text, '-', 3), ' ', 1), 2, '0') || ' ' || split_part(start_text, ' ', 2), '%Y-%m-%d %H:%M:%S') END AS s,
    CASE WHEN regexp_full_match(end_text, '\d{4}-\d{1,2}-\d{1,2} \d{2}:\d{2}:\d{2}') THEN try_strptime(split_part(end_text, '-', 1) || '-' || lpad(split_part(end_text, '-', 2), 2, '0') || '-' || lpad(split_part(split_part(end_text, '-', 3), ' ', 1), 2, '0') || ' ' || split_part(end_text, ' ', 2), '%Y-%m-%d %H:%M:%S') END AS e
  FROM fetch_ranges
),
valid AS (SELECT * FROM ranges WHERE s IS NOT NULL AND e IS NOT NULL AND s <= e),
months AS (
  SELECT range_id, s, e, i, date_trunc('month', s) + to_months(CAST(i AS INTEGER)) AS m
  FROM valid, LATERAL generate_series(0, datediff('month', date_trunc('month', s), date_trunc('month', e))) AS g(i)
)
SELECT range_id, CAST(i + 1 AS INTEGER) AS window_no,
  strftime(greatest(s, m), '%Y-%m-%d %H:%M:%S') AS window_start,
  strftime(least(e, CAST(last_day(m) AS TIMESTAMP) + INTERVAL '23:59:59'), '%Y-%m-%d %H:%M:%S') AS window_end
FROM months
