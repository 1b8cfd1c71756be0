-- Zero-filled risk per populated tract, year, month and weekday slot, 2014-2019, all cities.
WITH {incident_ctes},
cells AS (
  SELECT i.tract_geoid, i.year, i.month, i.dow AS slot, sum(i.severity) / max(p.population) AS risk
  FROM incidents i JOIN populated p USING (tract_geoid)
  WHERE i.year BETWEEN 2014 AND 2019
  GROUP BY ALL)
SELECT p.tract_geoid, CAST(y.year AS INT) AS year, CAST(m.month AS INT) AS month, CAST(s.slot AS INT) AS slot,
       CAST(NULL AS VARCHAR) AS ppo, CAST(NULL AS VARCHAR) AS violence, coalesce(c.risk, 0.0) AS risk
FROM populated p
CROSS JOIN (SELECT unnest(range(2014, 2020)) AS year) y
CROSS JOIN (SELECT unnest(range(1, 13)) AS month) m
CROSS JOIN (SELECT unnest(range(0, 7)) AS slot) s
LEFT JOIN cells c ON c.tract_geoid = p.tract_geoid AND c.year = y.year AND c.month = m.month AND c.slot = s.slot
