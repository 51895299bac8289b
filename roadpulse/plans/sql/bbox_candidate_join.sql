-- Every (stored event, segment) pair whose padded boxes overlap (brute force, no grid).
WITH RECURSIVE geo AS (SELECT DISTINCT hex(wkb_geometry) AS h FROM road_segments WHERE wkb_geometry IS NOT NULL),
hdr AS (
  SELECT h, le, CASE WHEN le THEN CAST('0x' || substr(substr(h, 3, 8), 7, 2)||substr(substr(h, 3, 8), 5, 2)||substr(substr(h, 3, 8), 3, 2)||substr(substr(h, 3, 8), 1, 2) AS UBIGINT) ELSE CAST('0x' || substr(h, 3, 8) AS UBIGINT) END AS gtype,
    CASE WHEN le THEN CAST('0x' || substr(substr(h, 11, 8), 7, 2)||substr(substr(h, 11, 8), 5, 2)||substr(substr(h, 11, 8), 3, 2)||substr(substr(h, 11, 8), 1, 2) AS UBIGINT) ELSE CAST('0x' || substr(h, 11, 8) AS UBIGINT) END AS cnt
  FROM (SELECT h, substr(h, 1, 2) = '01' AS le FROM geo)
),
walk(h, k, nparts, pos) AS (
  SELECT h, 0, cnt, 19 FROM hdr WHERE gtype = 5 AND cnt > 0
  UNION ALL
  SELECT h, k + 1, nparts, pos + 18 + 32 * CAST(CASE WHEN substr(h, pos, 2) = '01' THEN CAST('0x' || substr(substr(h, pos + 10, 8), 7, 2)||substr(substr(h, pos + 10, 8), 5, 2)||substr(substr(h, pos + 10, 8), 3, 2)||substr(substr(h, pos + 10, 8), 1, 2) AS UBIGINT) ELSE CAST('0x' || substr(h, pos + 10, 8) AS UBIGINT) END AS BIGINT)
  FROM walk WHERE k + 1 < nparts
),
parts AS (
  SELECT h, 0 AS k, le, 19 AS cstart, CAST(cnt AS BIGINT) AS n FROM hdr WHERE gtype = 2
  UNION ALL
  SELECT h, k, le, pos + 18 AS cstart, CAST(CASE WHEN le THEN CAST('0x' || substr(substr(h, pos + 10, 8), 7, 2)||substr(substr(h, pos + 10, 8), 5, 2)||substr(substr(h, pos + 10, 8), 3, 2)||substr(substr(h, pos + 10, 8), 1, 2) AS UBIGINT) ELSE CAST('0x' || substr(h, pos + 10, 8) AS UBIGINT) END AS BIGINT) AS n
  FROM (SELECT *, substr(h, pos, 2) = '01' AS le FROM walk)
),
vhex AS (
  SELECT p.h, p.k, g.i, p.le, substr(p.h, p.cstart + 32 * g.i, 16) AS xh, substr(p.h, p.cstart + 32 * g.i + 16, 16) AS yh
  FROM parts p, LATERAL generate_series(0, p.n - 1) AS g(i)
),
vbits AS (SELECT h, k, i, CASE WHEN le THEN CAST('0x' || substr(xh, 15, 2)||substr(xh, 13, 2)||substr(xh, 11, 2)||substr(xh, 9, 2)||substr(xh, 7, 2)||substr(xh, 5, 2)||substr(xh, 3, 2)||substr(xh, 1, 2) AS UBIGINT) ELSE CAST('0x' || xh AS UBIGINT) END AS xb, CASE WHEN le THEN CAST('0x' || substr(yh, 15, 2)||substr(yh, 13, 2)||substr(yh, 11, 2)||substr(yh, 9, 2)||substr(yh, 7, 2)||substr(yh, 5, 2)||substr(yh, 3, 2)||substr(yh, 1, 2) AS UBIGINT) ELSE CAST('0x' || yh AS UBIGINT) END AS yb FROM vhex),
pts AS (SELECT h, k, i, (CASE WHEN CAST((xb >> 52) & CAST(2047 AS UBIGINT) AS DOUBLE) = 0 THEN CAST(xb & CAST(4503599627370495 AS UBIGINT) AS DOUBLE) * pow(2.0, -1074) ELSE (1.0 + CAST(xb & CAST(4503599627370495 AS UBIGINT) AS DOUBLE) / 4503599627370496.0) * pow(2.0, CAST((xb >> 52) & CAST(2047 AS UBIGINT) AS DOUBLE) - 1023.0) END) * (CASE WHEN (xb >> 63) = CAST(1 AS UBIGINT) THEN -1.0 ELSE 1.0 END) AS x, (CASE WHEN CAST((yb >> 52) & CAST(2047 AS UBIGINT) AS DOUBLE) = 0 THEN CAST(yb & CAST(4503599627370495 AS UBIGINT) AS DOUBLE) * pow(2.0, -1074) ELSE (1.0 + CAST(yb & CAST(4503599627370495 AS UBIGINT) AS DOUBLE) / 4503599627370496.0) * pow(2.0, CAST((yb >> 52) & CAST(2047 AS UBIGINT) AS DOUBLE) - 1023.0) END) * (CASE WHEN (yb >> 63) = CAST(1 AS UBIGINT) THEN -1.0 ELSE 1.0 END) AS y FROM vbits),
segv AS (
  SELECT s.tmc, p.h, p.k, p.i, p.x, p.y
  FROM (SELECT DISTINCT tmc, hex(wkb_geometry) AS h FROM road_segments WHERE wkb_geometry IS NOT NULL) s
  JOIN pts p ON s.h = p.h
),
sbox AS (
  SELECT tmc, min(x) - (75.0 / (111320.0 * cos(radians(max(abs(y)))))) AS xmin, min(y) - (75.0 / 111320.0) AS ymin,
    max(x) + (75.0 / (111320.0 * cos(radians(max(abs(y)))))) AS xmax, max(y) + (75.0 / 111320.0) AS ymax
  FROM segv GROUP BY tmc
),
pairs AS (
  SELECT a.tmc, a.x AS x1, a.y AS y1, coalesce(b.x, a.x) AS x2, coalesce(b.y, a.y) AS y2
  FROM segv a LEFT JOIN segv b ON a.tmc = b.tmc AND a.h = b.h AND a.k = b.k AND b.i = a.i + 1
  WHERE b.i IS NOT NULL OR (a.i = 0 AND NOT EXISTS (SELECT 1 FROM segv c WHERE c.tmc = a.tmc AND c.h = a.h AND c.k = a.k AND c.i = 1))
),
edges AS (
  SELECT tmc, ax, ay, qx - ax AS dx, qy - ay AS dy, (qx - ax) * (qx - ax) + (qy - ay) * (qy - ay) AS l2
  FROM (SELECT tmc,
    CASE WHEN x1 < x2 OR (x1 = x2 AND y1 <= y2) THEN x1 ELSE x2 END AS ax,
    CASE WHEN x1 < x2 OR (x1 = x2 AND y1 <= y2) THEN y1 ELSE y2 END AS ay,
    CASE WHEN x1 < x2 OR (x1 = x2 AND y1 <= y2) THEN x2 ELSE x1 END AS qx,
    CASE WHEN x1 < x2 OR (x1 = x2 AND y1 <= y2) THEN y2 ELSE y1 END AS qy
  FROM pairs)
),
ev AS (SELECT event_id, point_geom.x AS px, point_geom.y AS py FROM stored_events WHERE point_geom IS NOT NULL),
ebox AS (
  SELECT event_id, px, py, px - (75.0 / (111320.0 * cos(radians(abs(py))))) AS xmin, py - (75.0 / 111320.0) AS ymin,
    px + (75.0 / (111320.0 * cos(radians(abs(py))))) AS xmax, py + (75.0 / 111320.0) AS ymax
  FROM ev
),
cand AS (
  SELECT e.event_id, s.tmc, e.px, e.py FROM ebox e JOIN sbox s
  ON e.xmin <= s.xmax AND e.xmax >= s.xmin AND e.ymin <= s.ymax AND e.ymax >= s.ymin
)
SELECT DISTINCT event_id, tmc FROM cand
