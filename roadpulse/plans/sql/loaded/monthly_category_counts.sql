-- Loaded events per month of start and category, with closed and matched counts.
SELECT CAST(year(creation) AS INTEGER) AS year, CAST(month(creation) AS INTEGER) AS month, event_category,
  count(*) AS events, count(close_time) AS closed, count(tmc) AS matched
FROM loaded GROUP BY 1, 2, 3
