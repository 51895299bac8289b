-- Per fetch run: records, records fetched over a day after their last update, and the largest lag.
WITH lu AS (
  SELECT batch_id, fetched_at, CASE WHEN (regexp_full_match(lastUpdate, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?') AND try_strptime(substr(lastUpdate, 1, 10) || ' ' || substr(lastUpdate, 12, 8), '%Y-%m-%d %H:%M:%S') IS NOT NULL) THEN CAST(replace(lastUpdate, 'T', ' ') AS TIMESTAMP) END AS u
  FROM raw_events
)
SELECT batch_id, count(*) AS records,
  count(*) FILTER (WHERE epoch_us(fetched_at) - epoch_us(u) > CAST(86400000000 AS BIGINT)) AS late,
  max((epoch_us(fetched_at) - epoch_us(u)) / 3600000000.0) AS max_lag_hours
FROM lu GROUP BY batch_id
