-- Closed count and mean, median and largest minutes from start to close per category.
SELECT event_category, count(*) AS closed, avg(m) AS avg_minutes, median(m) AS median_minutes, max(m) AS max_minutes
FROM (SELECT event_category, (epoch_us(close_time) - epoch_us(creation)) / 60000000.0 AS m FROM loaded
      WHERE creation IS NOT NULL AND close_time IS NOT NULL AND close_time >= creation)
GROUP BY event_category
