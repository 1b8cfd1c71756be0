-- Weekday-grain training rows for windows starting 2015, 2016 and 2017: two years of history, one of target.
WITH {incident_ctes},
cells AS (
  SELECT i.tract_geoid, i.year, i.month, i.dow, sum(i.severity) / max(p.population) AS v
  FROM incidents i JOIN populated p USING (tract_geoid)
  GROUP BY ALL),
grid AS (
  SELECT p.tract_geoid, f.first_year, k.k, m.month, d.dow
  FROM populated p
  CROSS JOIN (VALUES (2015), (2016), (2017)) f(first_year)
  CROSS JOIN (SELECT unnest(range(0, 3)) AS k) k
  CROSS JOIN (SELECT unnest(range(1, 13)) AS month) m
  CROSS JOIN (SELECT unnest(range(0, 7)) AS dow) d)
SELECT g.tract_geoid, CAST(g.first_year AS INT) AS first_year,
       list(coalesce(c.v, 0.0) ORDER BY g.k, g.month, g.dow) FILTER (WHERE g.k < 2) AS history,
       list(coalesce(c.v, 0.0) ORDER BY g.k, g.month, g.dow) FILTER (WHERE g.k = 2) AS target
FROM grid g
LEFT JOIN cells c ON c.tract_geoid = g.tract_geoid AND c.year = g.first_year + g.k AND c.month = g.month AND c.dow = g.dow
GROUP BY g.tract_geoid, g.first_year
