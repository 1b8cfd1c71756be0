-- Twelve monthly sums of each tract's forecast as of 2020-02-01 (its 2019 risk), tracts with an incident only.
WITH {incident_ctes},
cells AS (
  SELECT i.tract_geoid, i.month - 1 AS month_offset, sum(i.severity) / max(p.population) AS v
  FROM incidents i JOIN populated p USING (tract_geoid)
  WHERE i.year = 2019
  GROUP BY ALL)
SELECT t.tract_geoid, CAST(m.month_offset AS INT) AS month_offset, coalesce(c.v, 0.0) AS total
FROM (SELECT DISTINCT tract_geoid FROM cells) t
CROSS JOIN (SELECT unnest(range(0, 12)) AS month_offset) m
LEFT JOIN cells c ON c.tract_geoid = t.tract_geoid AND c.month_offset = m.month_offset
