-- Timestamp risks zeroed at or above twenty population standard deviations of all of them.
WITH {incident_ctes},
risks AS (
  SELECT i.tract_geoid, i.datetime, sum(i.severity) / max(p.population) AS risk
  FROM incidents i JOIN populated p USING (tract_geoid)
  GROUP BY ALL),
bound AS (SELECT 20 * coalesce(stddev_pop(risk), 0) AS b FROM risks)
SELECT tract_geoid, datetime, CASE WHEN risk < b THEN risk ELSE 0.0 END AS risk, NOT (risk < b) AS zeroed
FROM risks CROSS JOIN bound
