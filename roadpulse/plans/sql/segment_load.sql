-- Network rows with WKB geometry decoded to parts of (x, y) vertices.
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
plist AS (
  SELECT p.h, p.k, coalesce(list({'x': v.x, 'y': v.y} ORDER BY v.i) FILTER (WHERE v.i IS NOT NULL), []) AS verts
  FROM parts p LEFT JOIN pts v ON p.h = v.h AND p.k = v.k GROUP BY p.h, p.k
),
glist AS (SELECT h, list(verts ORDER BY k) AS parts FROM plist GROUP BY h)
SELECT r.tmc, r.road_name, r.direction, r.county, r.miles, r.frc, g.parts
FROM road_segments r LEFT JOIN glist g ON hex(r.wkb_geometry) = g.h
