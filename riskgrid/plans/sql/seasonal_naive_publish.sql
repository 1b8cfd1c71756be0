-- Forecast as of 2020-02-01: each tract's 2019 risk by month, weekday and hour (2016 values), tracts with an incident only.
WITH {incident_ctes},
cells AS (
  SELECT i.tract_geoid, (i.month - 1) * 168 + i.dow * 24 + i.hour AS idx, sum(i.severity) / max(p.population) AS v
  FROM incidents i JOIN populated p USING (tract_geoid)
  WHERE i.year = 2019
  GROUP BY ALL)
SELECT t.tract_geoid, CAST(2019 AS INT) AS year, CAST(1 AS INT) AS month,
       list(coalesce(c.v, 0.0) ORDER BY g.idx) AS forecast
FROM (SELECT DISTINCT tract_geoid FROM cells) t
CROSS JOIN (SELECT unnest(range(0, 2016)) AS idx) g
LEFT JOIN cells c ON c.tract_geoid = t.tract_geoid AND c.idx = g.idx
GROUP BY t.tract_geoid
