-- Incidents and summed severity strictly inside each ZIP area of the same city, over all years.
WITH {incident_ctes},
zip_shapes AS (
  SELECT zcta5ce10 AS zipcode, city_code,
         CASE geometry_type WHEN 'Polygon' THEN [CAST(CAST(coordinates AS JSON) AS DOUBLE[][][])]
              ELSE CAST(CAST(coordinates AS JSON) AS DOUBLE[][][][]) END AS shape
  FROM zip_areas),
zpolys AS (SELECT zipcode, city_code, unnest(shape) AS poly, unnest(range(1, len(shape) + 1)) AS pi FROM zip_shapes),
zrings AS (SELECT zipcode, city_code, pi, unnest(poly) AS ring, unnest(range(1, len(poly) + 1)) AS ri FROM zpolys),
-- Rings are closed first: a last vertex unlike the first is joined back to it.
zclosed AS (SELECT zipcode, city_code, pi, ri,
                   CASE WHEN ring[len(ring)] = ring[1] THEN ring ELSE list_append(ring, ring[1]) END AS ring
            FROM zrings),
zedge_idx AS (SELECT zipcode, city_code, pi, ri, ring, unnest(range(1, len(ring))) AS k FROM zclosed),
zedges AS (SELECT zipcode, city_code, pi, ri, ring[k][1] AS x1, ring[k][2] AS y1, ring[k + 1][1] AS x2, ring[k + 1][2] AS y2
           FROM zedge_idx),
zboxes AS (SELECT zipcode, city_code, min(least(x1, x2)) AS min_x, max(greatest(x1, x2)) AS max_x,
                  min(least(y1, y2)) AS min_y, max(greatest(y1, y2)) AS max_y FROM zedges GROUP BY ALL),
inc_edges AS (
  SELECT i.incident_id, e.zipcode, e.pi, e.ri, i.x, i.y, e.x1, e.y1, e.x2, e.y2
  FROM incidents i
  JOIN zboxes b ON b.city_code = i.city_code AND i.x BETWEEN b.min_x AND b.max_x AND i.y BETWEEN b.min_y AND b.max_y
  JOIN zedges e ON e.zipcode = b.zipcode),
rt AS (
  SELECT incident_id, zipcode, pi, ri,
         sum(CASE WHEN (y1 > y) <> (y2 > y)
                   AND ((x2 - x1) * (y - y1) - (x - x1) * (y2 - y1)) * (y2 - y1) > 0 THEN 1 ELSE 0 END) % 2 = 1 AS inside,
         bool_or((x2 - x1) * (y - y1) - (x - x1) * (y2 - y1) = 0
                 AND x BETWEEN least(x1, x2) AND greatest(x1, x2) AND y BETWEEN least(y1, y2) AND greatest(y1, y2)) AS on_edge
  FROM inc_edges GROUP BY ALL),
pt AS (SELECT incident_id, zipcode,
              bool_or(ri = 1 AND inside AND NOT on_edge) AND NOT bool_or(ri > 1 AND (inside OR on_edge)) AS contained
       FROM rt GROUP BY incident_id, zipcode, pi),
hits AS (SELECT DISTINCT incident_id, zipcode FROM pt WHERE contained),
counts AS (
  SELECT h.zipcode, count(*) AS n, sum(i.severity) AS s FROM hits h JOIN incidents i USING (incident_id) GROUP BY h.zipcode)
SELECT z.zcta5ce10 AS zipcode, z.city_code, CAST(coalesce(c.n, 0) AS BIGINT) AS incidents,
       CAST(coalesce(c.s, 0) AS BIGINT) AS severity_sum
FROM zip_areas z LEFT JOIN counts c ON c.zipcode = z.zcta5ce10
