-- The twenty road segments with the most loaded accidents.
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, tmc) AS INTEGER) AS rank, tmc, count(*) AS accidents
  FROM loaded WHERE event_category = 'accident' AND tmc IS NOT NULL GROUP BY tmc
) WHERE rank <= 20
