-- Whole-month windows for every distinct valid reload month.
WITH wins AS (
  SELECT DISTINCT run_id, year, month FROM reload_months
  WHERE year IS NOT NULL AND month BETWEEN 1 AND 12
),
bounds AS (
  SELECT run_id, year, month, CAST(make_date(year, month, 1) AS TIMESTAMP) AS ws,
    CAST(last_day(make_date(year, month, 1)) AS TIMESTAMP) + INTERVAL '23:59:59' AS we
  FROM wins
)
SELECT run_id, year, month, strftime(ws, '%Y-%m-%d %H:%M:%S') AS window_start,
  strftime(we, '%Y-%m-%d %H:%M:%S') AS window_end FROM bounds
