-- Delivered records and distinct ids per reload window, empty windows as zero.
WITH wins AS (
  SELECT DISTINCT run_id, year, month FROM reload_months
  WHERE year IS NOT NULL AND month BETWEEN 1 AND 12
),
bounds AS (
  SELECT run_id, year, month, CAST(make_date(year, month, 1) AS TIMESTAMP) AS ws,
    CAST(last_day(make_date(year, month, 1)) AS TIMESTAMP) + INTERVAL '23:59:59' AS we
  FROM wins
),
starts AS (
  SELECT id, batch_id, fetched_at, CASE WHEN (regexp_full_match(startDateTime, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?') AND try_strptime(substr(startDateTime, 1, 10) || ' ' || substr(startDateTime, 12, 8), '%Y-%m-%d %H:%M:%S') IS NOT NULL) THEN CAST(replace(startDateTime, 'T', ' ') AS TIMESTAMP) END AS st
  FROM raw_events
)
SELECT b.run_id, b.year, b.month, count(s.st) AS records, count(DISTINCT s.id) AS events
FROM bounds b LEFT JOIN starts s ON s.st >= b.ws AND s.st < b.we + INTERVAL 1 SECOND
GROUP BY b.run_id, b.year, b.month
