-- The tract strictly containing each advice request's point (lowest id), else null.
WITH {incident_ctes},
req AS (SELECT request_id, location.x AS x, location.y AS y FROM advice_requests),
req_edges AS (
  SELECT r.request_id, e.tract_geoid, e.pi, e.ri, r.x, r.y, e.x1, e.y1, e.x2, e.y2
  FROM req r JOIN boxes b ON r.x BETWEEN b.min_x AND b.max_x AND r.y BETWEEN b.min_y AND b.max_y
  JOIN edges e ON e.tract_geoid = b.tract_geoid),
rt AS (
  SELECT request_id, tract_geoid, pi, ri,
         sum(CASE WHEN (y1 > y) <> (y2 > y)
                   AND ((x2 - x1) * (y - y1) - (x - x1) * (y2 - y1)) * (y2 - y1) > 0 THEN 1 ELSE 0 END) % 2 = 1 AS inside,
         bool_or((x2 - x1) * (y - y1) - (x - x1) * (y2 - y1) = 0
                 AND x BETWEEN least(x1, x2) AND greatest(x1, x2) AND y BETWEEN least(y1, y2) AND greatest(y1, y2)) AS on_edge
  FROM req_edges GROUP BY ALL),
pt AS (SELECT request_id, tract_geoid,
              bool_or(ri = 1 AND inside AND NOT on_edge) AND NOT bool_or(ri > 1 AND (inside OR on_edge)) AS contained
       FROM rt GROUP BY request_id, tract_geoid, pi)
SELECT r.request_id, min(pt.tract_geoid) FILTER (WHERE pt.contained) AS tract_geoid
FROM advice_requests r LEFT JOIN pt USING (request_id)
GROUP BY r.request_id
