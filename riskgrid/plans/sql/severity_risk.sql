-- Severity per resident by tract, year, month, weekday and hour, populated tracts.
WITH {incident_ctes}
SELECT i.tract_geoid, i.year, i.month, i.dow, i.hour, sum(i.severity) / max(p.population) AS risk
FROM incidents i JOIN populated p USING (tract_geoid)
GROUP BY ALL
