-- Hour-of-week cell risk over the largest such cell anywhere.
WITH {incident_ctes},
cells AS (SELECT i.tract_geoid, i.year, i.month, i.dow, i.hour, sum(i.severity) / max(p.population) AS risk
          FROM incidents i JOIN populated p USING (tract_geoid) GROUP BY ALL)
SELECT tract_geoid, year, month, dow, hour, risk / (SELECT max(risk) FROM cells) AS value
FROM cells
