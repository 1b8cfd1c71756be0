-- Pearson correlation of the 2018 and 2019 hour-of-week risk cubes over all populated tracts, zero cells included.
WITH {incident_ctes},
cells AS (
  SELECT i.tract_geoid, i.year, i.month, 24 * i.dow + i.hour AS slot, sum(i.severity) / max(p.population) AS v
  FROM incidents i JOIN populated p USING (tract_geoid)
  WHERE i.year IN (2018, 2019)
  GROUP BY ALL),
pairs AS (
  SELECT coalesce(a.v, 0.0) AS a, coalesce(b.v, 0.0) AS b
  FROM populated p
  CROSS JOIN (SELECT unnest(range(1, 13)) AS month) m
  CROSS JOIN (SELECT unnest(range(0, 168)) AS slot) s
  LEFT JOIN cells a ON a.tract_geoid = p.tract_geoid AND a.year = 2018 AND a.month = m.month AND a.slot = s.slot
  LEFT JOIN cells b ON b.tract_geoid = p.tract_geoid AND b.year = 2019 AND b.month = m.month AND b.slot = s.slot)
SELECT count(*) AS n,
       CASE WHEN stddev_pop(a) * stddev_pop(b) <> 0 THEN covar_pop(a, b) / (stddev_pop(a) * stddev_pop(b)) END AS correlation
FROM pairs
