-- Loaded events per matched road segment and category.
SELECT tmc, event_category, count(*) AS events FROM loaded WHERE tmc IS NOT NULL GROUP BY tmc, event_category
