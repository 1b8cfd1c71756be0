-- Tracts of 2017 to 2019 with the score of their surroundings; hot tracts that touch share the lowest id of their group.
WITH RECURSIVE {incident_ctes},
risks AS (
  SELECT p.tract_geoid, p.city_code, coalesce(sum(i.severity), 0) / max(p.population) AS risk
  FROM populated p LEFT JOIN incidents i ON i.tract_geoid = p.tract_geoid AND i.year BETWEEN 2017 AND 2019
  GROUP BY ALL),
pairs AS (
  SELECT DISTINCT a.tract_geoid AS a, b.tract_geoid AS b
  FROM edges a JOIN edges b ON a.city_code = b.city_code AND a.tract_geoid <> b.tract_geoid
   AND ((a.x1 = b.x1 AND a.y1 = b.y1 AND a.x2 = b.x2 AND a.y2 = b.y2)
        OR (a.x1 = b.x2 AND a.y1 = b.y2 AND a.x2 = b.x1 AND a.y2 = b.y1))
  WHERE (a.x1, a.y1) <> (a.x2, a.y2) AND a.tract_geoid IN (SELECT tract_geoid FROM populated)
    AND b.tract_geoid IN (SELECT tract_geoid FROM populated)),
cities AS (SELECT city_code, count(*) AS n, avg(risk) AS mean, stddev_pop(risk) AS s, min(risk) < max(risk) AS varies
           FROM risks GROUP BY 1),
sums AS (SELECT r.tract_geoid, count(o.risk) AS neighbours, coalesce(sum(o.risk), 0) + max(r.risk) AS total
         FROM risks r LEFT JOIN pairs ON a = r.tract_geoid LEFT JOIN risks o ON o.tract_geoid = b GROUP BY 1),
scored AS (
  SELECT r.city_code, r.tract_geoid, r.risk, CAST(s.neighbours AS INT) AS neighbours,
         CASE WHEN varies AND neighbours + 1 < n THEN (total - (neighbours + 1) * mean)
              / (c.s * sqrt((n * (neighbours + 1) - (neighbours + 1) ** 2) / (n - 1))) END AS z
  FROM risks r JOIN sums s USING (tract_geoid) JOIN cities c USING (city_code)),
hot AS (SELECT tract_geoid FROM scored WHERE z > 1.96),
reach AS (
  SELECT tract_geoid, tract_geoid AS other FROM hot
  UNION
  SELECT r.tract_geoid, p.b FROM reach r JOIN pairs p ON p.a = r.other WHERE p.b IN (SELECT tract_geoid FROM hot))
SELECT s.*, coalesce(z > 1.96, false) AS hot, (SELECT min(other) FROM reach r WHERE r.tract_geoid = s.tract_geoid) AS hotspot_id
FROM scored s
