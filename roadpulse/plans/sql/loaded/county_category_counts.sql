-- Loaded events per county, state and category, with matched counts.
SELECT from_count, state, event_category, count(*) AS events, count(tmc) AS matched FROM loaded GROUP BY 1, 2, 3
