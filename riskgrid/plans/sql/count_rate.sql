-- Incidents per resident by tract, year, month and weekday, split by offence class.
WITH {incident_ctes}
SELECT i.tract_geoid, i.year, i.month, i.dow AS slot, i.ppo, i.violence, count(*) / max(p.population) AS rate
FROM incidents i JOIN populated p USING (tract_geoid)
GROUP BY ALL
