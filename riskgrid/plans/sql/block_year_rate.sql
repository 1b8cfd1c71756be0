-- Incidents per resident by populated tract and year, 0 for quiet years.
WITH {incident_ctes}
SELECT p.tract_geoid, CAST(y.year AS INT) AS year, coalesce(n.n, 0) / p.population AS rate
FROM populated p CROSS JOIN (SELECT unnest(range(2014, 2020)) AS year) y
LEFT JOIN (SELECT tract_geoid, year, count(*) AS n FROM incidents GROUP BY ALL) n
  ON n.tract_geoid = p.tract_geoid AND n.year = y.year
