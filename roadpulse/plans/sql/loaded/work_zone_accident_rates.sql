-- Accidents on segments while construction is open there and at other times, per road class.
, period AS (SELECT TIMESTAMP '2017-10-01' AS p0, TIMESTAMP '2019-01-01' AS p1),
placed AS (SELECT * FROM loaded, period WHERE tmc IS NOT NULL AND creation IS NOT NULL),
work AS (
  SELECT tmc, greatest(creation, p0) AS f, least(coalesce(close_time, p1), p1) AS t FROM placed
  WHERE event_category = 'construction' AND greatest(creation, p0) < least(coalesce(close_time, p1), p1)
),
hours AS (
  SELECT tmc, sum(greatest(epoch_us(t) - epoch_us(greatest(f, coalesce(reached, f))), 0)) / 3.6e9 AS open FROM (
    SELECT *, max(t) OVER (PARTITION BY tmc ORDER BY f, t ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reached FROM work
  ) GROUP BY tmc
),
accidents AS (
  SELECT a.tmc, count(*) AS n, count(*) FILTER (EXISTS (
    SELECT 1 FROM work w WHERE w.tmc = a.tmc AND w.f <= a.creation AND a.creation < w.t)) AS inside
  FROM placed a WHERE event_category = 'accident' AND creation >= p0 AND creation < p1 GROUP BY a.tmc
),
classes AS (SELECT tmc, max(frc) AS frc FROM road_segments GROUP BY tmc),
rates AS (
  SELECT frc, count(*) AS segments, sum(open) AS work_hours,
    sum((SELECT (epoch_us(p1) - epoch_us(p0)) / 3.6e9 FROM period) - open) AS other_hours,
    sum(coalesce(inside, 0)) AS work_accidents, sum(coalesce(n - inside, 0)) AS other_accidents
  FROM hours LEFT JOIN accidents USING (tmc) LEFT JOIN classes USING (tmc) GROUP BY frc
)
SELECT *, CASE WHEN other_accidents > 0 AND other_hours > 0 THEN work_accidents / work_hours / (other_accidents / other_hours) END AS rate_ratio
FROM rates
