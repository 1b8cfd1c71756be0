-- Severity per resident by tract and exact incident time.
WITH {incident_ctes}
SELECT i.tract_geoid, i.datetime, sum(i.severity) / max(p.population) AS risk
FROM incidents i JOIN populated p USING (tract_geoid)
GROUP BY ALL
